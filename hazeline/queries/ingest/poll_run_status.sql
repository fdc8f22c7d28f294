WITH polls AS (
    SELECT poll_id, min(station_id) AS station_id, min(fetched_at) AS started_at
    FROM (FROM air_polls UNION ALL FROM weather_polls UNION ALL FROM feed_polls)
    GROUP BY poll_id
), checked AS (
    SELECT poll_id, [
        name FOR name IN [
            'aqi', 'pm25', 'pm10', 'o3', 'no2', 'so2', 'co',
            'temperature', 'humidity', 'pressure', 'wind_speed'
        ] IF (to_json(reading) ->> name) IS NULL
    ] AS missing_fields
    FROM ${source_fallback} reading
)
SELECT polls.*, if(missing_fields IS NULL, 'FAILED', 'SUCCESS') AS fetch_step,
    CASE len(missing_fields) > 0 WHEN true THEN 'FAILED' WHEN false THEN 'SUCCESS' END
        AS engineering_step,
    missing_fields, coalesce(len(missing_fields) = 0, false) AS success
FROM polls LEFT JOIN checked USING (poll_id)

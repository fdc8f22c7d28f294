WITH checked AS (
    SELECT reading_id, station_id, [
        name FOR name IN [
            'ts', 'aqi', 'pm25', 'pm10', 'o3', 'no2', 'so2', 'co',
            'temperature', 'humidity', 'pressure', 'wind_speed'
        ] IF (cells ->> name) IS NULL
    ] AS missing_fields
    FROM (SELECT *, to_json(reading) AS cells FROM ${clean_readings} reading)
)
SELECT reading_id, station_id, len(missing_fields) = 0 AS is_valid, missing_fields FROM checked

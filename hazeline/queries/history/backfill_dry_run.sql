WITH requests AS (
    SELECT station_id, if(http_status = 200 AND json_valid(body), body, NULL) -> '$.hourly.time'
        AS times
    FROM (SELECT DISTINCT * FROM air_history)
), listed AS (
    SELECT station_id, count(*) AS requests,
        count(*) FILTER (json_type(times) IS DISTINCT FROM 'ARRAY') AS failed_requests,
        coalesce(sum(json_array_length(times)), 0)::BIGINT AS listed_hours
    FROM requests GROUP BY station_id
)
SELECT listed.*, count(ts) AS records, any_value(listed_hours) - count(ts) AS skipped_hours,
    count(DISTINCT ts) AS unique_records, min(ts) AS first_ts, max(ts) AS last_ts
FROM listed LEFT JOIN ${air_history_hours} hours
    ON hours.station_id = listed.station_id AND coalesce(us_aqi, pm25) IS NOT NULL
GROUP BY ALL

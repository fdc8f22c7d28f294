WITH counts AS (
    SELECT station_id, date_trunc('hour', ts) AS hour_start, count(*) AS arrivals
    FROM readings GROUP BY ALL
)
SELECT * FROM ${hourly_series} JOIN counts USING (station_id, hour_start)

WITH halves AS (
    SELECT station_id, aqi,
        row_number() OVER (station ORDER BY ts, reading_id) <= count(*) OVER station // 2 AS older
    FROM readings WHERE ts IS NOT NULL
    WINDOW station AS (PARTITION BY station_id)
)
SELECT station_id, count(*) AS record_count, avg(aqi) FILTER (older) AS first_mean,
    avg(aqi) FILTER (NOT older) AS second_mean,
    if(second_mean > first_mean, 'Increasing', 'Decreasing') AS trend,
    100 * (second_mean - first_mean) / nullif(first_mean, 0) AS change_percent
FROM halves
GROUP BY station_id

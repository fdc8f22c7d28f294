WITH pairs AS (
    SELECT station_id, aqi, lag(aqi) OVER (PARTITION BY station_id ORDER BY ts) - aqi AS miss
    FROM ${hourly_series}
    QUALIFY miss IS NOT NULL
)
SELECT station_id, count(*) AS pair_count, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae,
    1 - avg(miss ** 2) / nullif(var_pop(aqi), 0) AS r2
FROM pairs
GROUP BY station_id

WITH recent AS (
    SELECT station_id, arg_max(hours, ts) AS latest,
        count(*) FILTER (ts >= '2025-02-27') AS history_rows,
        list(aqi::DOUBLE ORDER BY ts DESC) AS every_aqi
    FROM ${hourly_series} hours
    WHERE aqi IS NOT NULL AND ts <= '2025-03-01'
    GROUP BY station_id
)
SELECT station_id, latest.ts AS current_ts, latest.aqi AS current_aqi,
    if(latest.aqi > 0, latest.aqi, 85) AS recent_aqi, history_rows,
    coalesce(nullif(latest.temperature, 0), 25) AS temperature,
    coalesce(nullif(latest.humidity, 0), 50) AS humidity,
    coalesce(nullif(latest.pressure, 0), 1013) AS pressure,
    coalesce(nullif(latest.wind_speed, 0), 10) AS wind_speed,
    past[1] AS aqi_lag_1h, past[3] AS aqi_lag_3h, past[6] AS aqi_lag_6h, past[12] AS aqi_lag_12h,
    past[24] AS aqi_lag_24h, list_avg(past[:6]) AS aqi_rolling_mean_6h,
    list_avg(past[:12]) AS aqi_rolling_mean_12h, list_avg(past) AS aqi_rolling_mean_24h,
    list_stddev_pop(past) AS aqi_rolling_std_24h
FROM (SELECT *, if(history_rows >= 24, every_aqi[:24], repeat(every_aqi[:1], 24))
    AS past FROM recent)

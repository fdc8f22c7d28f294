-- The training matrix before its gaps are filled.
SELECT station_id, ts, aqi, calendar.* EXCLUDE (obs_date),
    temperature, humidity, pressure, wind_speed,
    lag(aqi::DOUBLE, 1) OVER w AS aqi_lag_1h, lag(aqi::DOUBLE, 3) OVER w AS aqi_lag_3h,
    lag(aqi::DOUBLE, 6) OVER w AS aqi_lag_6h, lag(aqi::DOUBLE, 12) OVER w AS aqi_lag_12h,
    lag(aqi::DOUBLE, 24) OVER w AS aqi_lag_24h,
    avg(aqi) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS aqi_rolling_mean_6h,
    avg(aqi) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS aqi_rolling_mean_12h,
    avg(aqi) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS aqi_rolling_mean_24h,
    stddev_samp(aqi) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS aqi_rolling_std_24h,
    aqi_lag_1h - lag(aqi, 2) OVER w AS aqi_change_1h,
    aqi_lag_1h - lag(aqi, 7) OVER w AS aqi_change_6h
FROM ${hourly_series}, LATERAL ${calendar_of_ts} calendar
WHERE ts BETWEEN '2024-12-01' AND '2025-03-01'
WINDOW w AS (PARTITION BY station_id ORDER BY ts)
QUALIFY row_number() OVER w > 24 AND aqi IS NOT NULL

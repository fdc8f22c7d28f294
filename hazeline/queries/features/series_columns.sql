-- The lag and rolling columns along the rows of the enclosing statement's table "series".
SELECT reading_id, station_id, ts,
    lag(aqi, 1) OVER w AS aqi_lag_1h, lag(aqi, 3) OVER w AS aqi_lag_3h,
    lag(aqi, 6) OVER w AS aqi_lag_6h, lag(aqi, 12) OVER w AS aqi_lag_12h,
    lag(aqi, 24) OVER w AS aqi_lag_24h,
    lag(pm25, 1) OVER w AS pm25_lag_1h, lag(pm25, 3) OVER w AS pm25_lag_3h,
    lag(pm25, 6) OVER w AS pm25_lag_6h, lag(pm25, 12) OVER w AS pm25_lag_12h,
    lag(pm25, 24) OVER w AS pm25_lag_24h,
    lag(pm10, 1) OVER w AS pm10_lag_1h, lag(pm10, 3) OVER w AS pm10_lag_3h,
    lag(pm10, 6) OVER w AS pm10_lag_6h, lag(pm10, 12) OVER w AS pm10_lag_12h,
    lag(pm10, 24) OVER w AS pm10_lag_24h,
    lag(temperature, 1) OVER w AS temperature_lag_1h,
    lag(temperature, 3) OVER w AS temperature_lag_3h,
    lag(temperature, 6) OVER w AS temperature_lag_6h,
    lag(temperature, 12) OVER w AS temperature_lag_12h,
    lag(temperature, 24) OVER w AS temperature_lag_24h,
    lag(humidity, 1) OVER w AS humidity_lag_1h, lag(humidity, 3) OVER w AS humidity_lag_3h,
    lag(humidity, 6) OVER w AS humidity_lag_6h, lag(humidity, 12) OVER w AS humidity_lag_12h,
    lag(humidity, 24) OVER w AS humidity_lag_24h,
    avg(aqi) OVER (w ROWS 5 PRECEDING) AS aqi_rolling_mean_6h,
    avg(aqi) OVER (w ROWS 11 PRECEDING) AS aqi_rolling_mean_12h,
    avg(aqi) OVER (w ROWS 23 PRECEDING) AS aqi_rolling_mean_24h,
    stddev_samp(aqi) OVER (w ROWS 5 PRECEDING) AS aqi_rolling_std_6h,
    stddev_samp(aqi) OVER (w ROWS 11 PRECEDING) AS aqi_rolling_std_12h,
    stddev_samp(aqi) OVER (w ROWS 23 PRECEDING) AS aqi_rolling_std_24h,
    avg(pm25) OVER (w ROWS 5 PRECEDING) AS pm25_rolling_mean_6h,
    avg(pm25) OVER (w ROWS 11 PRECEDING) AS pm25_rolling_mean_12h,
    avg(pm25) OVER (w ROWS 23 PRECEDING) AS pm25_rolling_mean_24h,
    aqi - aqi_lag_1h AS aqi_change_1h, aqi - aqi_lag_6h AS aqi_change_6h
FROM series
WINDOW w AS (PARTITION BY station_id ORDER BY ts, reading_id)

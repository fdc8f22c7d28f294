SELECT model_name, day_no, count(*) AS pair_count, sqrt(avg((saved.aqi - hours.aqi) ** 2)) AS rmse,
    avg(abs(saved.aqi - hours.aqi)) AS mae, 1 - rmse ** 2 / nullif(var_pop(hours.aqi), 0) AS r2
FROM ${saved_days} saved JOIN ${hourly_series} hours
    ON hours.station_id = saved.station_id AND hour_start = for_date + INTERVAL 12 HOUR
WHERE model_name IS NOT NULL AND day_no + saved.aqi + hours.aqi IS NOT NULL
GROUP BY model_name, day_no

SELECT station_id, hour(ts)::INT AS hour, count(*) AS value_count, avg(aqi) AS mean_aqi,
    stddev_samp(aqi) AS std_aqi, mean_aqi - std_aqi AS band_low, mean_aqi + std_aqi AS band_high,
    row_number() OVER (PARTITION BY station_id ORDER BY mean_aqi DESC, hour) = 1 AS is_peak,
    row_number() OVER (PARTITION BY station_id ORDER BY mean_aqi, hour) = 1 AS is_best
FROM readings
WHERE ts IS NOT NULL AND aqi IS NOT NULL
GROUP BY station_id, hour

SELECT station_id, ts::DATE AS obs_date, count(*) AS record_count, avg(aqi) AS mean_aqi,
    min(aqi) AS min_aqi, max(aqi) AS max_aqi, stddev_samp(aqi) AS std_aqi, avg(pm25) AS mean_pm25,
    avg(pm10) AS mean_pm10, avg(no2) AS mean_no2, avg(so2) AS mean_so2
FROM ${clean_readings}
WHERE ts IS NOT NULL
GROUP BY ALL

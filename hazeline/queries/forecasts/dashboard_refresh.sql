WITH kept AS (FROM ${hourly_series} WHERE aqi IS NOT NULL AND ts <= '2025-03-01'),
recent AS (
    SELECT station_id, count(*) AS record_count, min(ts)::DATE AS first_date,
        max(ts)::DATE AS last_date, avg(aqi) AS mean_aqi, min(aqi) AS min_aqi, max(aqi) AS max_aqi,
        stddev_samp(aqi) AS std_aqi
    FROM kept WHERE ts >= '2024-12-01' GROUP BY station_id
), charts AS (
    SELECT station_id, list(aqi ORDER BY point_no)[2:] AS days
    FROM ${selected_model_forecast} GROUP BY station_id
)
SELECT station_id, ts AS current_ts, aqi AS current_aqi, category, color, pm25, pm10, o3, no2,
    humidity, coalesce(record_count, 0) AS record_count,
    recent.* EXCLUDE (station_id, record_count),
    days[1] AS forecast_1, days[2] AS forecast_2, days[3] AS forecast_3
FROM kept
JOIN ${categories} ON aqi > above AND aqi <= up_to
LEFT JOIN recent USING (station_id)
LEFT JOIN charts USING (station_id)
QUALIFY ts = max(ts) OVER (PARTITION BY station_id)

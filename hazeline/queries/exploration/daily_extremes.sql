SELECT station_id, count(*) AS day_count, avg(mean_aqi) AS mean_of_daily_means,
    max(mean_aqi) AS highest_mean, first(obs_date ORDER BY mean_aqi DESC, obs_date) AS highest_date,
    min(mean_aqi) AS lowest_mean, first(obs_date ORDER BY mean_aqi, obs_date) AS lowest_date,
    avg(std_aqi) AS mean_daily_std
FROM ${daily_summary}
WHERE mean_aqi IS NOT NULL
GROUP BY station_id

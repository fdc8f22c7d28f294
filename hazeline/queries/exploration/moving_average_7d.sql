SELECT station_id, obs_date, mean_aqi AS daily_mean,
    if(count(mean_aqi) OVER week = 7, avg(mean_aqi) OVER week, NULL) AS moving_average
FROM ${daily_summary}
WINDOW week AS (PARTITION BY station_id ORDER BY obs_date ROWS 6 PRECEDING)

-- Sums are whole numbers of millionths, so one division lands on a tie exactly when there is one.
SELECT station_id, ts::DATE AS obs_date, request_id, count(us_aqi) AS aqi_hours,
    round_even(sum((us_aqi * 1e6)::BIGINT) / (count(us_aqi) * 1e6), 0)::INT AS aqi,
    coalesce(round_even(sum((pm25 * 1e6)::BIGINT) / (count(pm25) * 1e5), 0) / 10, 35) AS pm25
FROM ${air_history_hours}
GROUP BY station_id, obs_date, request_id
HAVING count(us_aqi) > 0
QUALIFY request_id = max(request_id) OVER (PARTITION BY station_id, obs_date)

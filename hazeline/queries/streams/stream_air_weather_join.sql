WITH answers AS ${grid_answers}
SELECT air.poll_id, air.station_id, air.fetched_at AS ts, air.sent['us_aqi'] AS us_aqi,
    air.sent['pm2_5'] AS pm25, weather.poll_id IS NOT NULL AS has_weather,
    weather.sent['temperature_2m'] AS temperature, weather.sent['relative_humidity_2m'] AS humidity,
    weather.sent['surface_pressure'] AS pressure, weather.sent['wind_speed_10m'] AS wind_speed
FROM answers air LEFT JOIN answers weather
    ON weather.kind = 'weather' AND weather.poll_id = air.poll_id
    AND abs(epoch_us(weather.fetched_at) - epoch_us(air.fetched_at)) <= 7200000000
WHERE air.kind = 'air'

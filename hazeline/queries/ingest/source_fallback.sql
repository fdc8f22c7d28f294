WITH grid AS ${current_air_readings},
feed AS (
    SELECT * EXCLUDE (station_name) FROM ${feed_readings}
    WHERE station_id IN (SELECT station_id FROM stations WHERE feed <> '' AND feed NOT LIKE 'geo:%')
)
SELECT poll_id, f.station_id, f.ts, f.aqi,
    coalesce(f.pm25, g.pm25) AS pm25, coalesce(f.pm10, g.pm10) AS pm10, coalesce(f.o3, g.o3) AS o3,
    coalesce(f.no2, g.no2) AS no2, coalesce(f.so2, g.so2) AS so2, coalesce(f.co, g.co) AS co,
    coalesce(f.temperature, g.temperature) AS temperature, f.humidity,
    coalesce(f.pressure, g.pressure) AS pressure,
    coalesce(f.wind_speed, g.wind_speed) AS wind_speed,
    f.latitude, f.longitude,
    if(g.ts IS NOT NULL AND f.pm25 + f.pm10 + f.o3 + f.no2 + f.so2 + f.co + f.temperature
        + f.pressure + f.wind_speed IS NULL, 'feed+grid', 'feed') AS data_source
FROM feed f LEFT JOIN grid g USING (poll_id)
UNION ALL
SELECT grid.*, latitude, longitude, 'grid'
FROM grid LEFT JOIN stations USING (station_id)
WHERE poll_id NOT IN (SELECT poll_id FROM feed)

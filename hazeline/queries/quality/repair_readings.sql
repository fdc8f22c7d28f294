WITH sound AS (
    SELECT reading_id, station_id, ts, nullif(COLUMNS('aqi|pm|o3|o2|^co|pressure|wind'), 0),
        if(temperature BETWEEN 5 AND 50, temperature, NULL) AS temperature,
        if(humidity BETWEEN 5 AND 100, humidity, NULL) AS humidity
    FROM ${clean_readings}
), rounded AS (
    SELECT reading_id, station_id, ts, aqi,
        round_even(co::TEXT::DECIMAL(30, 18), 2)::TEXT::DOUBLE AS co,
        round_even(
            COLUMNS('pm|o3|o2|temperature|humidity|pressure|wind')::TEXT::DECIMAL(30, 18), 1
        )::TEXT::DOUBLE
    FROM sound
)
SELECT reading_id, station_id, ts, coalesce(aqi, 50) AS aqi, coalesce(pm25, 12) AS pm25,
    coalesce(pm10, 25) AS pm10, coalesce(o3, 30) AS o3, coalesce(no2, 15) AS no2,
    coalesce(so2, 5) AS so2, coalesce(co, 0.5) AS co, coalesce(temperature, 28) AS temperature,
    coalesce(humidity, 65) AS humidity, coalesce(pressure, 1013) AS pressure,
    coalesce(wind_speed, 8) AS wind_speed,
    (11 - list_count([aqi, pm25, pm10, o3, no2, so2, co, temperature, humidity, pressure,
        wind_speed])
    )::INT AS defaults_used
FROM rounded

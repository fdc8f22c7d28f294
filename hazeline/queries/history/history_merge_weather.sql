WITH merged AS (
    SELECT request_id, list_index, air.station_id, air.ts,
        coalesce(us_aqi, ${index_of_concentration}) AS aqi,
        coalesce(pm25, (high - low) / (top - bottom) * (us_aqi - bottom) + low, 500) AS pm25,
        pm10, o3, no2, so2, co_ug / 1000 AS co, temperature, humidity, pressure, wind_speed
    FROM (SELECT *, pm25 AS concentration FROM ${air_history_hours}) air
    LEFT JOIN ${weather_history_hours} USING (request_id, time_text)
    LEFT JOIN ${pm25_bands} ON us_aqi BETWEEN bottom AND top
    WHERE us_aqi IS NOT NULL OR air.pm25 IS NOT NULL
), rounded AS (
    SELECT request_id, list_index, station_id, ts, round_even(nullif(aqi, 0), 0)::INT AS aqi,
        round_even(nullif(co, 0)::TEXT::DECIMAL(30, 18), 2)::TEXT::DOUBLE AS co,
        round_even(
            nullif(COLUMNS('pm|o3|o2|temperature|humidity|pressure|wind'), 0)::TEXT::DECIMAL(30,
                18), 1
        )::TEXT::DOUBLE
    FROM merged
)
SELECT request_id, list_index, station_id, ts, coalesce(aqi, 50) AS aqi, coalesce(pm25, 12) AS pm25,
    coalesce(pm10, 25) AS pm10, coalesce(o3, 30) AS o3, coalesce(no2, 15) AS no2,
    coalesce(so2, 5) AS so2, coalesce(co, 0.5) AS co, coalesce(temperature, 28) AS temperature,
    coalesce(humidity, 65) AS humidity, coalesce(pressure, 1013) AS pressure,
    coalesce(wind_speed, 8) AS wind_speed
FROM rounded

SELECT reading_id, station_id, ts,
    list_count([aqi, pm25, pm10, o3, no2, so2, co, temperature, humidity, pressure,
        wind_speed])::INT
        AS present_count,
    coalesce(COLUMNS(* EXCLUDE (reading_id, station_id, ts, data_source)), 0)
FROM ${clean_readings}
WHERE present_count >= 4

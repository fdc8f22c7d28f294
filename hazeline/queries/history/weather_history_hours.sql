SELECT request_id, time_text, station_id, ts,
    v[1] AS temperature, v[2] AS humidity, v[3] AS pressure, v[4] AS wind_speed
FROM ${history_places}
WHERE kind = 'weather' AND ts IS NOT NULL
QUALIFY list_index = max(list_index) OVER (PARTITION BY request_id, time_text)

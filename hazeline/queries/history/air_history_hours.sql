SELECT request_id, list_index, station_id, request_kind, time_text, ts, v[1] AS us_aqi,
    v[2] AS pm25, v[3] AS pm10, v[4] AS o3, v[5] AS no2, v[6] AS so2, v[7] AS co_ug
FROM ${history_places}
WHERE kind = 'air' AND in_all_lists AND ts <= fetched_at

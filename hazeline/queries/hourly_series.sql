-- The last arrival of each station and clock hour.
SELECT station_id, date_trunc('hour', ts) AS hour_start, ts,
    * EXCLUDE (station_id, ts, data_source)
FROM ${clean_readings}
WHERE ts IS NOT NULL
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY station_id, hour_start)

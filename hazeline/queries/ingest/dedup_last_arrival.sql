SELECT station_id, ts, * EXCLUDE (station_id, ts, data_source), count(*) OVER same AS deliveries
FROM ${clean_readings}
WHERE ts IS NOT NULL
WINDOW same AS (PARTITION BY station_id, ts)
QUALIFY reading_id = max(reading_id) OVER same

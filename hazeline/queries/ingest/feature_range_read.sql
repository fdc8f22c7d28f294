SELECT * EXCLUDE (hour_start, reading_id) FROM ${hourly_series}
WHERE ts BETWEEN '2024-11-01' AND '2025-03-01'

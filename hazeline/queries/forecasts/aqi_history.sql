SELECT station_id, ts, aqi FROM ${hourly_series}
WHERE aqi IS NOT NULL AND ts BETWEEN '2024-12-01' AND '2025-03-01'

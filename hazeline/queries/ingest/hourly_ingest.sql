WITH polled AS ${hourly_ingest_stream}
FROM polled
UNION ALL BY NAME
SELECT hours.* EXCLUDE (reading_id), calendar.*, latitude, longitude
FROM ${hourly_series} hours
ANTI JOIN polled USING (station_id, hour_start)
LEFT JOIN stations USING (station_id), LATERAL ${calendar_of_ts} calendar

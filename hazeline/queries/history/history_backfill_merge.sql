WITH loaded AS ${history_backfill}, hours AS ${hourly_series}
SELECT station_id, hour_start, loaded.ts, request_id,
    if(reading_id IS NULL, 'inserted', 'updated') AS outcome,
    loaded.* EXCLUDE (station_id, hour_start, ts, request_id)
FROM loaded LEFT JOIN hours USING (station_id, hour_start)
UNION ALL BY NAME
SELECT hours.* EXCLUDE (reading_id), 'kept' AS outcome, calendar.*, latitude, longitude
FROM hours
ANTI JOIN loaded USING (station_id, hour_start)
LEFT JOIN stations USING (station_id), LATERAL ${calendar_of_ts} calendar

WITH complete AS (
    SELECT * EXCLUDE (data_source) FROM ${clean_readings}
    WHERE COLUMNS(* EXCLUDE (data_source)) IS NOT NULL
)
SELECT reading_id, station_id, ts, calendar.*, complete.* EXCLUDE (reading_id, station_id, ts),
    latitude, longitude
FROM complete LEFT JOIN stations USING (station_id), LATERAL ${calendar_of_ts} calendar

WITH series AS ${hourly_series},
wide AS (FROM ${filled_series} JOIN ${series_columns} USING (reading_id, station_id, ts))
SELECT station_id, ts, coalesce(COLUMNS(* EXCLUDE (reading_id, station_id, ts)), 0) FROM wide

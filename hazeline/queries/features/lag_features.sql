WITH series AS (FROM ${clean_readings} WHERE ts IS NOT NULL)
SELECT reading_id, station_id, ts, COLUMNS('_lag_') FROM ${series_columns}

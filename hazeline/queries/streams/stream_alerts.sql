WITH waiting AS (SELECT reading_id, station_id, ts, aqi, reading_id AS turn FROM readings)
SELECT reading_id, station_id, ts, alert_level, aqi FROM ${firings} WHERE fired

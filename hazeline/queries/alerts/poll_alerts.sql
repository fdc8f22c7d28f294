-- The alerts that the polls raise, without the wording of their messages.
WITH waiting AS (
    SELECT poll_id, station_id, ts, aqi, row_number() OVER (ORDER BY ts, poll_id) AS turn
    FROM ${source_fallback}
)
SELECT poll_id, station_id, ts, alert_level, aqi FROM ${firings} WHERE fired

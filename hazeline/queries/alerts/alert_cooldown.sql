WITH waiting AS (
    SELECT reading_id, station_id, ts, aqi, row_number() OVER (ORDER BY ts, reading_id) AS turn
    FROM readings
)
SELECT * EXCLUDE (turn), max(ts) FILTER (fired) OVER (
    PARTITION BY station_id, alert_level ORDER BY turn
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS last_fired_ts
FROM ${firings}

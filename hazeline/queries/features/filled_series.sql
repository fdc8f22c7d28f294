-- The enclosing statement's table "series" with its measures filled forward, then backward.
SELECT reading_id, station_id, ts, aqi, coalesce(
    last_value(COLUMNS('pm|o3|o2|^co|temperature|humidity|pressure|wind') IGNORE NULLS)
        OVER forward,
    last_value(COLUMNS('pm|o3|o2|^co|temperature|humidity|pressure|wind') IGNORE NULLS)
        OVER backward,
    0
)
FROM series
WINDOW forward AS (PARTITION BY station_id ORDER BY ts, reading_id),
    backward AS (PARTITION BY station_id ORDER BY ts DESC, reading_id DESC)

SELECT reading_id, station_id, coalesce(
    COLUMNS('pm|o3|o2|^co|temperature|humidity|pressure|wind'),
    median(COLUMNS('pm|o3|o2|^co|temperature|humidity|pressure|wind'))
        OVER (PARTITION BY station_id),
    median(COLUMNS('pm|o3|o2|^co|temperature|humidity|pressure|wind')) OVER ()
)
FROM ${clean_readings}

-- The readings with null in place of NaN.
SELECT reading_id, station_id, ts, aqi,
    CASE WHEN NOT isnan(COLUMNS('pm|o3|o2|^co|temperature|humidity|pressure|wind'))
        THEN COLUMNS('pm|o3|o2|^co|temperature|humidity|pressure|wind') END,
    data_source
FROM readings

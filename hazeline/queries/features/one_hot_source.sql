SELECT reading_id, data_source,
    [(level IS NOT DISTINCT FROM data_source)::INT FOR level IN coalesce(levels[2:], [])]
        AS indicators
FROM (
    SELECT *, (
        SELECT list(DISTINCT data_source ORDER BY data_source) FROM readings
        WHERE data_source IS NOT NULL
    ) AS levels
    FROM readings
)

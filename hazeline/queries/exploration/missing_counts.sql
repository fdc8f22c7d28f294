WITH cells AS (
    SELECT station_id, column_name, value IS NULL AS missing FROM ${value_cells}
    UNION ALL SELECT station_id, 'ts', ts IS NULL FROM readings
)
SELECT station_id, column_name, count(*) FILTER (missing) AS missing_count, count(*) AS record_count
FROM cells
GROUP BY station_id, column_name
HAVING missing_count > 0

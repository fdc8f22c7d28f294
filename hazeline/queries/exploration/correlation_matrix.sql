WITH cells AS (
    FROM ${value_cells} WHERE column_name IN ('pm25', 'pm10', 'o3', 'no2', 'so2', 'co', 'aqi')
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells a JOIN cells b USING (reading_id)
GROUP BY ALL

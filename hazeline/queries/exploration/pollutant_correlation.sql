SELECT station_id, column_name AS pollutant, count(value + aqi) AS pair_count,
    nullif(corr(value, aqi), 'NaN') AS correlation,
    row_number() OVER (
        PARTITION BY station_id ORDER BY round(correlation, 6) DESC NULLS LAST, pollutant
    )::INT AS rank_no
FROM ${value_cells}
WHERE column_name IN ('pm25', 'pm10', 'o3', 'no2', 'so2', 'co')
GROUP BY station_id, column_name

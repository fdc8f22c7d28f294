WITH compared AS (
    SELECT reading_id, station_id, aqi AS reported_aqi, ${index_of_concentration} AS calculated_aqi
    FROM (SELECT *, coalesce(pm25, 12) AS concentration FROM ${clean_readings})
)
SELECT *,
    CASE WHEN reported_aqi IS NULL THEN 'missing'
        WHEN reported_aqi < 1 OR reported_aqi > 500 THEN 'out_of_range'
        WHEN abs(reported_aqi - calculated_aqi) > 80 THEN 'mismatch' ELSE 'kept' END AS verdict,
    if(verdict = 'kept', reported_aqi, coalesce(nullif(calculated_aqi, 0), 50)) AS final_aqi
FROM compared

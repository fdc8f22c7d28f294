SELECT reading_id, coalesce(given.aqi, derived_aqi) AS aqi,
    coalesce(given.pm25, (high - low) / (top - bottom) * (given.aqi - bottom) + low, 500) AS pm25,
    CASE WHEN given.aqi IS NULL THEN 'aqi' WHEN given.pm25 IS NULL THEN 'pm25' ELSE 'none' END
        AS derived
FROM ${clean_readings} given
JOIN ${aqi_from_pm25} USING (reading_id)
LEFT JOIN ${pm25_bands} ON given.aqi BETWEEN bottom AND top
WHERE given.aqi IS NOT NULL OR given.pm25 IS NOT NULL

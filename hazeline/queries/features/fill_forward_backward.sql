WITH series AS (FROM ${clean_readings} WHERE ts IS NOT NULL),
gaps AS (
    SELECT reading_id,
        10 - list_count([pm25, pm10, o3, no2, so2, co, temperature, humidity, pressure, wind_speed])
            AS gaps
    FROM series
)
SELECT filled.*, gaps::INT AS filled_count FROM ${filled_series} filled JOIN gaps USING (reading_id)

WITH latest AS (
    SELECT prediction_id, saved_at, current_aqi FROM predictions
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY saved_at DESC, prediction_id DESC
    ) = 1
)
SELECT station_id, model_index, day_index, prediction_id, saved_at, current_aqi, model_name,
    is_best, day_no, for_date, aqi, category
FROM ${saved_days}
JOIN latest USING (prediction_id)
LEFT JOIN ${categories} ON aqi > above AND aqi <= up_to

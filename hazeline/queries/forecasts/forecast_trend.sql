WITH chosen AS (
    SELECT *,
        coalesce([one FOR one IN all_model_predictions IF one.is_best][1], all_model_predictions[1])
            AS entry
    FROM predictions WHERE len(all_model_predictions) > 0
)
SELECT prediction_id, station_id, entry.model_name, current_aqi,
    if(isnan(entry.predictions[-1].aqi), NULL, entry.predictions[-1].aqi) AS last_aqi,
    CASE WHEN last_aqi + current_aqi IS NULL THEN NULL
        WHEN last_aqi > current_aqi * 1.1e0 THEN 'WORSENING'
        WHEN last_aqi < current_aqi * 0.9e0 THEN 'IMPROVING' ELSE 'STABLE' END AS trend
FROM chosen

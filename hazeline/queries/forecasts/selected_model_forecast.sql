WITH latest AS (
    SELECT *,
        [one FOR one IN all_model_predictions IF one.model_name = 'gradient_boosting'][1] AS chosen,
        if(len(chosen['predictions']) > 0, chosen, all_model_predictions[1]) AS entry
    FROM predictions
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY saved_at DESC,
        prediction_id DESC) = 1
), days AS (
    SELECT *, unnest(entry.predictions) AS forecast,
        generate_subscripts(entry.predictions, 1)::INT AS point_no
    FROM latest
), points AS (
    SELECT station_id, 0 AS point_no, prediction_id, entry.model_name, 'Current' AS point_type,
        saved_at AS point_ts, coalesce(current_aqi, 100)::DOUBLE AS aqi
    FROM days WHERE days.point_no = 1
    UNION ALL
    SELECT station_id, point_no, prediction_id, entry.model_name, 'Forecast',
        try_cast(regexp_extract(forecast.for_date, '^\d{4}-\d\d-\d\d$') AS TIMESTAMP),
        if(isfinite(forecast.aqi), forecast.aqi, 0)
    FROM days
)
SELECT points.*, category, color FROM points JOIN ${categories} ON aqi > above AND aqi <= up_to

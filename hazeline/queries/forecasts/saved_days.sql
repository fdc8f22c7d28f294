-- Every day of every model of every saved forecast record.
WITH entries AS (
    SELECT prediction_id, station_id, ts, unnest(all_model_predictions) AS entry,
        (generate_subscripts(all_model_predictions, 1) - 1)::INT AS model_index
    FROM predictions
), days AS (
    SELECT *, unnest(entry.predictions) AS forecast,
        (generate_subscripts(entry.predictions, 1) - 1)::INT AS day_index
    FROM entries
)
SELECT prediction_id, model_index, day_index, station_id, ts, entry.model_name, entry.is_best,
    forecast.day_no,
    try_cast(regexp_extract(forecast.for_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS for_date,
    if(isnan(forecast.aqi), NULL, forecast.aqi) AS aqi
FROM days

WITH ranked AS (
    SELECT prediction_id,
        row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, prediction_id DESC) AS rank_no
    FROM predictions
)
SELECT prediction_id, model_index, day_index, station_id, rank_no::INT AS rank_no, ts, model_name,
    is_best, day_no, for_date, aqi
FROM ${saved_days} JOIN ranked USING (prediction_id)
WHERE rank_no <= 10

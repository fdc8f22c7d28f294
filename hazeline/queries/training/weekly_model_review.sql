WITH errors AS (
    SELECT model_name, count(*) AS row_count, sqrt(avg((prediction - aqi) ** 2)) AS rmse,
        avg(abs(prediction - aqi)) AS mae, 1 - rmse ** 2 / nullif(var_pop(aqi), 0) AS r2
    FROM ${score_served_models}
    GROUP BY model_name
)
SELECT errors.*, is_best AS was_best,
    r2 IS NOT NULL AND row_number() OVER (ORDER BY r2 DESC, model_name) = 1 AS now_best
FROM errors JOIN served_models USING (model_name)

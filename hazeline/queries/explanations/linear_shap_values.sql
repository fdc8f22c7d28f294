WITH effects AS (
    SELECT station_id, ts, model_name, intercept AS base_value,
        intercept + sum(coefficient * z) OVER (PARTITION BY station_id, ts, model_name)
            AS prediction,
        feature || '_shap' AS feature, coefficient * z AS effect
    FROM ${scaled_inputs}
    WHERE ts >= '2025-01-30'
        AND model_name IN (SELECT model_name FROM served_models WHERE len(nodes) = 0)
)
SELECT station_id, ts, model_name, base_value, prediction, coalesce(COLUMNS('_shap'), 0)
FROM (
    PIVOT effects ON feature IN (
        hour_shap, day_shap, month_shap, year_shap, day_of_week_shap, is_weekend_shap,
        time_of_day_shap, temperature_shap, humidity_shap, pressure_shap, wind_speed_shap,
        aqi_lag_1h_shap, aqi_lag_3h_shap, aqi_lag_6h_shap, aqi_lag_12h_shap, aqi_lag_24h_shap,
        aqi_rolling_mean_6h_shap, aqi_rolling_mean_12h_shap, aqi_rolling_mean_24h_shap,
        aqi_rolling_std_24h_shap, aqi_change_1h_shap, aqi_change_6h_shap
    ) USING sum(effect)
)

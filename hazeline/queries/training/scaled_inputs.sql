-- Every matrix row with each served model's standardised inputs, in the model's order.
WITH cells AS (
    UNPIVOT (SELECT station_id, ts, aqi, COLUMNS(* EXCLUDE (station_id, ts, aqi))::DOUBLE
        FROM ${training_matrix})
    ON COLUMNS(* EXCLUDE (station_id, ts, aqi)) INTO NAME feature VALUE value
), features AS (
    SELECT model_name, intercept, tree_weight, unnest(feature_names) AS feature,
        generate_subscripts(feature_names, 1) AS place, unnest(scaler_mean) AS mean,
        unnest(scaler_scale) AS scale, unnest(coefficients) AS coefficient
    FROM served_models
)
SELECT * EXCLUDE (mean, scale), (value - mean) / scale AS z FROM cells JOIN features USING (feature)

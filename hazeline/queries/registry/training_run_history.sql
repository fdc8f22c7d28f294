WITH last_saves AS (
    SELECT *, min(archived_at) OVER (PARTITION BY station_id, run_id) AS run_ts
    FROM ${archived_versions}
    QUALIFY version_id = max(version_id) OVER (PARTITION BY station_id, run_id, model_name)
)
SELECT station_id, run_id, run_ts, count(*)::INT AS model_count,
    list(
        struct_pack(model_name, train_rmse, train_mae, train_r2, test_rmse, test_mae, test_r2)
        ORDER BY model_name
    ) AS models,
    arg_max(model_name, version_id) FILTER (is_best) AS best_model
FROM last_saves
GROUP BY ALL

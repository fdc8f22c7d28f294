WITH runs AS (
    SELECT *, [model FOR model IN models IF model.model_name = best_model][1] AS best
    FROM ${training_run_history}
)
SELECT station_id,
    row_number() OVER (PARTITION BY station_id ORDER BY run_ts DESC, run_id DESC)::INT AS rank_no,
    run_id, run_ts, model_count, best_model, best.test_r2, best.test_mae, best.test_rmse
FROM runs
QUALIFY rank_no <= 10

-- The model archive with its metrics as columns and null in place of NaN.
SELECT version_id, station_id, run_id, model_name, archived_at, is_best, feature_names,
    CASE WHEN NOT isnan(COLUMNS('^(train|test)_')) THEN COLUMNS('^(train|test)_') END
FROM (SELECT *, metrics.* FROM model_archive)

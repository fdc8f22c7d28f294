SELECT station_id, model_name, version_id, archived_at AS trained_at,
    strftime(archived_at, '%Y%m%d_%H%M%S') AS model_version, is_best, feature_names,
    COLUMNS('^(train|test)_'), count(*) OVER model AS version_count
FROM ${archived_versions}
WINDOW model AS (PARTITION BY station_id, model_name)
QUALIFY version_id = max(version_id) OVER model

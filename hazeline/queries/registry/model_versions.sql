SELECT station_id,
    row_number() OVER (PARTITION BY station_id ORDER BY archived_at DESC, version_id DESC)::INT
        AS rank_no,
    version_id, model_name, archived_at, is_best, len(feature_names)::INT AS feature_count,
    test_r2, test_mae, test_rmse
FROM ${archived_versions}
WHERE model_name = 'gradient_boosting'
QUALIFY rank_no <= 10

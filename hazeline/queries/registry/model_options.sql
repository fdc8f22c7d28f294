WITH entries AS (
    SELECT station_id, model_name, min(version_id) AS first_save,
        arg_max(is_best, version_id) AS is_best, arg_max(coalesce(test_r2, 0), version_id) AS score,
        array_to_string(
            [upper(word[1]) || lower(word[2:])
                FOR word IN regexp_split_to_array(model_name, '[_ ]')],
            ' '
        ) AS display_name
    FROM ${archived_versions}
    GROUP BY station_id, model_name
), leaders AS (
    SELECT station_id, max(first_save) AS first_save, true AS leads
    FROM entries WHERE is_best GROUP BY station_id
)
SELECT station_id, model_name,
    row_number() OVER (PARTITION BY station_id ORDER BY leads NULLS LAST, first_save)::INT
        AS option_no,
    display_name,
    display_name || if(is_best, ' (BEST - R2=', ' (R2=')
        || round_even(score::TEXT::DECIMAL(30, 18), 4)::DECIMAL(30, 4) || ')' AS option_label,
    is_best
FROM entries LEFT JOIN leaders USING (station_id, first_save)

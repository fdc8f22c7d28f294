WITH RECURSIVE inputs AS (
    SELECT station_id, ts, model_name, aqi, intercept, tree_weight, list(z ORDER BY place) AS z,
        coalesce(sum(coefficient * z), 0) AS linear_part
    FROM ${scaled_inputs}
    GROUP BY ALL
), nodes AS (
    SELECT model_name, unnest(nodes, recursive := true) FROM served_models
), walk AS (
    SELECT station_id, ts, nodes.* FROM inputs JOIN nodes USING (model_name) WHERE node_no = 0
    UNION ALL
    SELECT station_id, ts, nodes.*
    FROM walk
    JOIN inputs USING (station_id, ts, model_name)
    JOIN nodes ON nodes.model_name = walk.model_name AND nodes.tree_no = walk.tree_no
        AND nodes.node_no = if(z[walk.feature_no + 1] <= walk.threshold, walk.left_no,
            walk.right_no)
    WHERE walk.leaf_value IS NULL
), leaves AS (
    SELECT station_id, ts, model_name, sum(leaf_value) AS total FROM walk GROUP BY ALL
)
SELECT station_id, ts, model_name, aqi,
    intercept + linear_part + tree_weight * coalesce(total, 0) AS prediction
FROM inputs LEFT JOIN leaves USING (station_id, ts, model_name)

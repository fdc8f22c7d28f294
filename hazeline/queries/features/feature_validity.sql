WITH counts AS (
    SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (station_id, ts, aqi)))
    FROM ${unfilled_matrix}
)
SELECT feature, row_count, present_count, present_count / nullif(row_count, 0) AS present_share,
    2 * present_count > row_count OR 2 * max(present_count) OVER () <= row_count AS selected
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (row_count)) INTO NAME feature VALUE present_count)

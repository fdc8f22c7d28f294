WITH split AS (
    SELECT *, if(
        row_number() OVER (station ORDER BY ts) <= 4 * count(*) OVER station // 5, 'train', 'test'
    ) AS side
    FROM ${training_matrix}
    WINDOW station AS (PARTITION BY station_id)
)
SELECT station_id, ts, aqi, side,
    (
        COLUMNS(* EXCLUDE (station_id, ts, aqi, side))
        - avg(COLUMNS(* EXCLUDE (station_id, ts, aqi, side))) FILTER (side = 'train') OVER ()
    ) / coalesce(nullif(
        stddev_pop(COLUMNS(* EXCLUDE (station_id, ts, aqi, side))) FILTER (side = 'train') OVER (),
        0
    ), 1)
FROM split

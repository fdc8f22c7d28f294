WITH winners AS (
    SELECT * EXCLUDE (data_source) FROM ${source_fallback}
    WHERE COLUMNS(* EXCLUDE (latitude, longitude)) IS NOT NULL
    QUALIFY poll_id = max(poll_id) OVER (PARTITION BY station_id, date_trunc('hour', ts))
)
SELECT station_id, date_trunc('hour', ts) AS hour_start, ts, poll_id, calendar.*,
    winners.* EXCLUDE (poll_id, station_id, ts)
FROM winners, LATERAL ${calendar_of_ts} calendar

WITH winners AS (
    SELECT * FROM ${history_merge_weather}
    QUALIFY row_number() OVER (
        PARTITION BY station_id, date_trunc('hour', ts)
        ORDER BY ts DESC, request_id DESC, list_index DESC
    ) = 1
)
SELECT station_id, date_trunc('hour', ts) AS hour_start, ts, request_id, calendar.*,
    winners.* EXCLUDE (request_id, list_index, station_id, ts), latitude, longitude
FROM winners LEFT JOIN stations USING (station_id), LATERAL ${calendar_of_ts} calendar

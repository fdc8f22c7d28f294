WITH latest AS (
    SELECT * EXCLUDE (hour_start, reading_id) FROM ${hourly_series}
    QUALIFY ts = max(ts) OVER (PARTITION BY station_id)
)
SELECT station_id, 1 AS rank_no, ts, calendar.*, latest.* EXCLUDE (station_id, ts),
    latitude, longitude
FROM latest LEFT JOIN stations USING (station_id), LATERAL ${calendar_of_ts} calendar

SELECT station_id, ts, aqi, hour, day, month, year, day_of_week, is_weekend, time_of_day, coalesce(
    COLUMNS('temperature|humidity|pressure|wind|aqi_'),
    median(COLUMNS('temperature|humidity|pressure|wind|aqi_')) OVER (),
    0
)
FROM ${unfilled_matrix}

-- The calendar fields of the enclosing row's ts, for a lateral join.
SELECT ts::DATE AS obs_date, hour(ts)::INT AS hour, day(ts)::INT AS day, month(ts)::INT AS month,
    year(ts)::INT AS year, (isodow(ts) - 1)::INT AS day_of_week,
    (isodow(ts) > 5)::INT AS is_weekend,
    CASE WHEN hour(ts) < 6 OR hour(ts) > 21 THEN 4 ELSE hour(ts) // 6 END::INT AS time_of_day

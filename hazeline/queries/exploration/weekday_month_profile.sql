WITH periods AS (
    SELECT station_id, aqi, unnest(['weekday', 'month']) AS period_kind,
        unnest([isodow(ts) - 1, month(ts)])::INT AS period_no,
        unnest([dayname(ts), strftime(ts, '%b')]) AS period_name
    FROM readings WHERE ts IS NOT NULL AND aqi IS NOT NULL
)
SELECT station_id, period_kind, period_no, period_name, count(*) AS value_count,
    avg(aqi) AS mean_aqi,
    row_number() OVER (rivals ORDER BY mean_aqi DESC, period_no) = 1 AS is_worst,
    row_number() OVER (rivals ORDER BY mean_aqi, period_no) = 1 AS is_best
FROM periods
GROUP BY station_id, period_kind, period_no, period_name
WINDOW rivals AS (PARTITION BY station_id, period_kind)

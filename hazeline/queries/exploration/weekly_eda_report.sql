WITH hours AS (
    SELECT station_id, ts, aqi,
        row_number() OVER (station ORDER BY ts) <= count(*) OVER station // 2 AS older,
        avg(aqi) OVER (PARTITION BY station_id, ts::DATE) AS of_date,
        avg(aqi) OVER (PARTITION BY station_id, hour(ts)) AS of_hour,
        avg(aqi) OVER (PARTITION BY station_id, isodow(ts)) AS of_weekday,
        avg(aqi) OVER (PARTITION BY station_id, month(ts)) AS of_month
    FROM ${hourly_series}
    WHERE ts BETWEEN '2024-03-01' AND '2025-03-01'
    WINDOW station AS (PARTITION BY station_id)
)
SELECT station_id, count(*) AS record_count, min(ts) AS first_ts, max(ts) AS last_ts,
    avg(aqi) AS mean_aqi, median(aqi) AS median_aqi, count(*) FILTER (aqi > 300) AS hazardous_count,
    first(ts::DATE ORDER BY of_date DESC, ts) FILTER (aqi IS NOT NULL) AS worst_date,
    first(hour(ts) ORDER BY of_hour DESC, hour(ts)) FILTER (aqi IS NOT NULL)::INT AS peak_hour,
    first(isodow(ts) - 1 ORDER BY of_weekday DESC, isodow(ts)) FILTER (aqi IS NOT NULL)::INT
        AS worst_day_of_week,
    first(month(ts) ORDER BY of_month DESC, month(ts)) FILTER (aqi IS NOT NULL)::INT AS worst_month,
    if(avg(aqi) FILTER (older) < avg(aqi) FILTER (NOT older), 'Increasing', 'Decreasing') AS trend
FROM hours
GROUP BY station_id

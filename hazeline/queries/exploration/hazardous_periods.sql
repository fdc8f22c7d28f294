WITH totals AS (
    SELECT station_id, count(*) FILTER (aqi > 300) AS hazardous_count,
        count(*) FILTER (aqi BETWEEN 201 AND 300) AS very_unhealthy_count,
        count(*) FILTER (aqi BETWEEN 151 AND 200) AS unhealthy_count
    FROM readings
    WHERE ts IS NOT NULL
    GROUP BY station_id
)
SELECT station_id,
    row_number() OVER (PARTITION BY station_id ORDER BY ts, reading_id)::INT AS rank_no,
    reading_id, ts, aqi, hazardous_count, very_unhealthy_count, unhealthy_count
FROM readings JOIN totals USING (station_id)
WHERE ts IS NOT NULL AND aqi > 300
QUALIFY rank_no <= 10

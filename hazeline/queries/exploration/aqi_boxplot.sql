WITH boxes AS (
    SELECT station_id, count(aqi) AS value_count, quantile_cont(aqi, 0.25) AS q25,
        quantile_cont(aqi, 0.5) AS q50, quantile_cont(aqi, 0.75) AS q75
    FROM readings WHERE aqi IS NOT NULL GROUP BY station_id
)
SELECT boxes.*,
    least(min(aqi) FILTER (aqi >= q25 - 1.5 * (q75 - q25)), q25) AS low_whisker,
    greatest(max(aqi) FILTER (aqi <= q75 + 1.5 * (q75 - q25)), q75) AS high_whisker,
    count(*) FILTER (aqi < q25 - 1.5 * (q75 - q25)) AS low_outliers,
    count(*) FILTER (aqi > q75 + 1.5 * (q75 - q25)) AS high_outliers
FROM boxes JOIN readings USING (station_id)
GROUP BY station_id, value_count, q25, q50, q75

WITH ranges AS (
    SELECT station_id, if(min(aqi) = max(aqi), 0.5e0, 0) AS margin, min(aqi) - margin AS lo,
        max(aqi) + margin AS hi
    FROM readings WHERE aqi IS NOT NULL GROUP BY station_id
), binned AS (
    SELECT station_id, least(floor(30 * (aqi - lo) / (hi - lo)), 29) AS bin_no, count(*) AS found
    FROM readings JOIN ranges USING (station_id) WHERE aqi IS NOT NULL GROUP BY ALL
)
SELECT station_id, bins.bin_no, lo + bins.bin_no * (hi - lo) / 30 AS bin_low,
    lo + (bins.bin_no + 1) * (hi - lo) / 30 AS bin_high, coalesce(found, 0) AS record_count
FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM ranges) bins
LEFT JOIN binned USING (station_id, bin_no)

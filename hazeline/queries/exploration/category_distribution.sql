WITH counted AS (
    SELECT station_id, count(*) AS total, list(aqi) AS every_aqi FROM readings GROUP BY station_id
), listed AS (
    SELECT *, unnest((SELECT list(categories) FROM ${categories} categories), recursive := true)
    FROM counted
)
SELECT station_id, category_no, category,
    len([aqi FOR aqi IN every_aqi IF aqi > above AND aqi <= up_to]) AS record_count,
    100 * record_count / total AS percent_of_all,
    len([aqi FOR aqi IN every_aqi IF aqi > greatest(above, 0) AND aqi <= least(up_to, 500)])
        AS on_scale_count
FROM listed

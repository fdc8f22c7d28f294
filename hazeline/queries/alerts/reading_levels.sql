-- The alert level of each reading, without the wording of its message.
SELECT reading_id, station_id, aqi,
    CASE WHEN aqi < 100 THEN 'good' WHEN aqi < 150 THEN 'moderate' WHEN aqi < 200 THEN 'unhealthy'
        WHEN aqi < 300 THEN 'very_unhealthy' ELSE 'hazardous' END AS alert_level,
    alert_level NOT IN ('good', 'moderate') AS should_alert
FROM readings
WHERE aqi IS NOT NULL

-- The rows that fire among the enclosing statement's table "waiting", taken in order of "turn".
WITH RECURSIVE leveled AS (
    SELECT *,
        CASE WHEN aqi >= 300 THEN 'hazardous' WHEN aqi >= 200 THEN 'very_unhealthy'
            ELSE 'unhealthy' END AS alert_level
    FROM waiting WHERE aqi >= 150 AND ts IS NOT NULL
), fired AS (
    SELECT unnest(arg_min(leveled, turn)) FROM leveled GROUP BY station_id, alert_level
    UNION ALL
    SELECT unnest(arg_min(later, later.turn))
    FROM fired JOIN leveled later USING (station_id, alert_level)
    WHERE later.turn > fired.turn AND later.ts > fired.ts + INTERVAL 6 HOUR
    GROUP BY station_id, alert_level
)
SELECT *, turn IN (SELECT turn FROM fired) AS fired FROM leveled

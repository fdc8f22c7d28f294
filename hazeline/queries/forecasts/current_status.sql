SELECT station_id, reading.* EXCLUDE (station_id, data_source), category,
    CASE WHEN aqi > 300 THEN 'URGENT' WHEN aqi > 200 THEN 'ALERT' WHEN aqi > 150 THEN 'WARNING'
        ELSE 'OK' END AS urgency
FROM ${clean_readings} reading JOIN ${categories} ON aqi > above AND aqi <= up_to
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, reading_id DESC) = 1

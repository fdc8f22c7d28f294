WITH answers AS ${grid_answers},
defaulted AS (
    SELECT air.poll_id, air.station_id, air.fetched_at AS ts,
        map_concat(MAP {
            'us_aqi': 50e0, 'pm10': 25, 'ozone': 30, 'nitrogen_dioxide': 15, 'sulphur_dioxide': 5,
            'carbon_monoxide': 500
        }, air.sent) AS a,
        map_concat(MAP {
            'relative_humidity_2m': 65e0, 'surface_pressure': 1013, 'wind_speed_10m': 8
        }, weather.sent) AS w
    FROM answers air
    LEFT JOIN answers weather ON weather.kind = 'weather' AND weather.poll_id = air.poll_id
    WHERE air.kind = 'air'
), unrounded AS (
    SELECT poll_id, station_id, ts, round_even(a['us_aqi'], 0) AS reported,
        coalesce(a['pm2_5'], 12) AS concentration, concentration AS pm25, a['pm10'] AS pm10,
        a['ozone'] AS o3, a['nitrogen_dioxide'] AS no2, a['sulphur_dioxide'] AS so2,
        a['carbon_monoxide'] / 1000 AS co,
        if(w['temperature_2m'] BETWEEN 5 AND 50, w['temperature_2m'], 28) AS temperature,
        w['relative_humidity_2m'] AS humidity, w['surface_pressure'] AS pressure,
        w['wind_speed_10m'] AS wind_speed
    FROM defaulted
)
SELECT poll_id, station_id, ts,
    CASE WHEN reported BETWEEN 1 AND 500 AND abs(reported - calculated) <= 80 THEN reported
        ELSE coalesce(nullif(calculated, 0), 50) END::INT AS aqi,
    round_even(COLUMNS('^(pm25|pm10|o3|no2|so2)$')::TEXT::DECIMAL(30, 18), 1)::TEXT::DOUBLE,
    round_even(co::TEXT::DECIMAL(30, 18), 2)::TEXT::DOUBLE AS co,
    round_even(COLUMNS('temperature|humidity|pressure|wind')::TEXT::DECIMAL(30, 18),
        1)::TEXT::DOUBLE
FROM (SELECT *, ${index_of_concentration} AS calculated FROM unrounded)
WHERE pm10 + o3 + no2 + so2 + co + humidity + pressure + wind_speed IS NOT NULL

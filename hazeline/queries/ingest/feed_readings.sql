WITH parsed AS (
    SELECT DISTINCT poll_id, station_id, fetched_at AS ts, if(json_valid(body), body, NULL) AS body
    FROM feed_polls WHERE http_status = 200
), sent AS (
    SELECT poll_id, station_id, ts, body ->> '$.data.city.name' AS name,
        trim(coalesce((body -> '$.data.aqi')::TEXT, '100'), '"') AS aqi_text,
        [try_cast((body -> ('$.data.city.geo[' || n || ']'))::TEXT AS DOUBLE) FOR n IN [0, 1]]
            AS geo,
        [
            if(json_exists(body, '$.data.iaqi.' || item[1] || '.v'),
                try_cast((body -> ('$.data.iaqi.' || item[1] || '.v'))::TEXT AS DOUBLE), item[2])
            FOR item IN [
                ('pm25', 35e0), ('pm10', 60), ('o3', 20), ('no2', 15), ('so2', 5), ('co', 0.5),
                ('t', 28), ('h', 65), ('p', 1013), ('w', 8)
            ]
        ] AS v,
        coalesce(v[1], 35) AS concentration
    FROM parsed
    WHERE (body ->> '$.status') = 'ok' AND json_type(body, '$.data') = 'OBJECT'
)
SELECT poll_id, station_id, ts,
    if(regexp_full_match(aqi_text, '[0-9]+') AND try_cast(aqi_text AS INT) BETWEEN 1 AND 500,
        try_cast(aqi_text AS INT), ${index_of_concentration}) AS aqi,
    v[1] AS pm25, v[2] AS pm10, v[3] AS o3, v[4] AS no2, v[5] AS so2, v[6] AS co,
    v[7] AS temperature, if(v[8] BETWEEN 5 AND 100, v[8], 65) AS humidity, v[9] AS pressure,
    v[10] AS wind_speed, coalesce(name, station_name) AS station_name,
    coalesce(geo[1], latitude) AS latitude, coalesce(geo[2], longitude) AS longitude
FROM sent LEFT JOIN stations USING (station_id)

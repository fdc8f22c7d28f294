-- Each place in the lists of the air and weather history, with a time where its text is one.
WITH requests AS (
    SELECT 'air' AS kind, * FROM air_history UNION SELECT 'weather', * FROM weather_history
), parsed AS (
    SELECT * EXCLUDE (body), if(json_valid(body), body, NULL) -> '$.hourly' AS hourly,
        if(kind = 'air',
            ['us_aqi', 'pm2_5', 'pm10', 'ozone', 'nitrogen_dioxide', 'sulphur_dioxide',
                'carbon_monoxide'],
            ['temperature_2m', 'relative_humidity_2m', 'surface_pressure', 'wind_speed_10m'])
                AS keys
    FROM requests WHERE http_status = 200
), lists AS (
    SELECT * EXCLUDE (hourly), hourly ->> '$.time[*]' AS times,
        [if(json_type(hourly -> key) = 'ARRAY', hourly -> key, NULL)::JSON[] FOR key IN keys]
            AS lists
    FROM parsed WHERE json_type(hourly, '$.time') = 'ARRAY'
), places AS (
    SELECT * EXCLUDE (times, lists), unnest([{
        'list_index': (n - 1)::INT,
        'time_text': times[n],
        'in_all_lists': len([one FOR one IN lists IF len(one) < n]) = 0,
        'v': [try_cast(one[n]::TEXT AS DOUBLE) FOR one IN lists]
    } FOR n IN range(1, len(times) + 1)], max_depth := 2)
    FROM lists
)
SELECT *, try_strptime(
    regexp_extract(time_text, '^(\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?)(Z|[+-]\d\d:\d\d)?$', 1),
    ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']
) AS ts
FROM places

-- The usable answers of the grid provider: their keys, and the values that are numbers.
WITH answers AS (
    SELECT 'air' AS kind, * FROM air_polls UNION SELECT 'weather', * FROM weather_polls
), parsed AS (
    SELECT *, if(json_valid(body), body, NULL) -> '$.current' AS current
    FROM answers WHERE http_status = 200
)
SELECT kind, poll_id, station_id, fetched_at,
    map(json_keys(current), [
        if(json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(item AS DOUBLE), NULL)
        FOR item IN json_extract(current, '$.*')
    ]) AS sent
FROM parsed
WHERE json_type(current) = 'OBJECT' AND len(json_keys(current)) > 0

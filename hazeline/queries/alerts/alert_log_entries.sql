WITH lines AS (
    SELECT log_id, station_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(log_text, '\r?\n') AS lines FROM alert_logs)
), numbered AS (
    SELECT *, trim(substr(line, strpos(line, ':') + 1)) AS rest,
        count(*) FILTER (line LIKE 'Alert Level:%') OVER (PARTITION BY log_id ORDER BY line_no)::INT
            AS entry_no
    FROM lines
)
SELECT log_id, entry_no, station_id,
    replace(lower(arg_min(rest, line_no)), ' ', '_') AS alert_level,
    try_cast(regexp_extract(arg_min(rest, line_no) FILTER (line LIKE 'AQI:%'), '^[+-]?\d+$') AS INT)
        AS aqi,
    try_cast(regexp_extract(
        arg_min(rest, line_no) FILTER (line LIKE 'Timestamp:%'), '^[\d-]{10}T[\d:]{8}(\.\d+)?$'
    ) AS TIMESTAMP) AS alert_ts
FROM numbered
WHERE entry_no > 0
GROUP BY log_id, entry_no, station_id

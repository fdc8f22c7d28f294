WITH in_window AS (
    SELECT station_id, aqi, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS row_no
    FROM ${hourly_series}
    WHERE ts BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2025-03-01'
), counted AS (
    SELECT station_id,
        (SELECT count(*) FROM ${hourly_series} AS h WHERE h.station_id = s.station_id) AS total_records,
        (SELECT count(*) FROM in_window AS w WHERE w.station_id = s.station_id) AS training_records,
        (SELECT count(aqi) FROM in_window AS w WHERE w.station_id = s.station_id AND row_no > 24) AS sample_rows
    FROM (SELECT station_id FROM stations UNION SELECT station_id FROM readings) AS s
)
SELECT *,
    if(total_records < 100, 'FAILED', 'SUCCESS') AS data_check,
    CASE WHEN data_check = 'SUCCESS' THEN if(training_records = 0, 'FAILED', 'SUCCESS') END AS data_fetch,
    CASE WHEN data_fetch = 'SUCCESS'
        THEN if(sample_rows < 2, 'FAILED', if(sample_rows < 20, 'WARNING', 'SUCCESS')) END AS sample_check,
    coalesce(sample_check <> 'FAILED', false) AS success
FROM counted

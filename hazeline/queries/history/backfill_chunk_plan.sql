WITH planned AS (
    SELECT station_id, unnest([1, 2, 3, 4]) AS chunk_no,
        unnest(['archive', 'archive', 'archive', 'recent']) AS request_kind,
        unnest(['2024-12-01', '2025-01-01', '2025-02-01', '2025-02-24']::DATE[]) AS start_date,
        unnest(['2024-12-31', '2025-01-31', '2025-02-24', '2025-02-28']::DATE[]) AS end_date
    FROM stations
), counted AS (
    SELECT planned.*, 24 * (end_date - start_date + 1) AS expected_hours,
        count(DISTINCT date_trunc('hour', ts)) AS stored_hours
    FROM planned LEFT JOIN readings
        ON readings.station_id = planned.station_id AND ts::DATE BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT *, stored_hours < expected_hours AS needs_fetch FROM counted

SELECT station_id, count(DISTINCT log_id) AS file_count, count(entry_no) AS total_alerts,
    last(alert_ts ORDER BY log_id, entry_no) FILTER (alert_ts IS NOT NULL) AS last_alert
FROM (SELECT log_id, station_id FROM alert_logs)
LEFT JOIN ${alert_log_entries} USING (log_id, station_id)
GROUP BY station_id

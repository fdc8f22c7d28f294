SELECT DISTINCT * EXCLUDE (reading_id, data_source) FROM ${clean_readings} WHERE ts IS NOT NULL

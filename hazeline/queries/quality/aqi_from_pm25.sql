SELECT reading_id, pm25, ${index_of_concentration} AS derived_aqi
FROM (SELECT *, pm25 AS concentration FROM ${clean_readings})

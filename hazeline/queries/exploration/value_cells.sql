-- One row for each of a reading's eleven values, nulls included.
SELECT station_id, aqi,
    unnest([
        'aqi', 'pm25', 'pm10', 'o3', 'no2', 'so2', 'co',
        'temperature', 'humidity', 'pressure', 'wind_speed'
    ]) AS column_name,
    unnest([aqi, pm25, pm10, o3, no2, so2, co, temperature, humidity, pressure, wind_speed])
        AS value,
    reading_id
FROM ${clean_readings}

SELECT reading_id, station_id, aqi, category, color
FROM readings JOIN ${categories} ON aqi > above AND aqi <= up_to

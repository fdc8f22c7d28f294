"""Mappings from column names to provider response keys."""

# The grid provider uses the same keys for current values and hourly history.
AIR_KEYS = {
    "us_aqi": "us_aqi",
    "pm25": "pm2_5",
    "pm10": "pm10",
    "o3": "ozone",
    "no2": "nitrogen_dioxide",
    "so2": "sulphur_dioxide",
    "co_ug": "carbon_monoxide",
}
WEATHER_KEYS = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "pressure": "surface_pressure",
    "wind_speed": "wind_speed_10m",
}

# The grid provider reports carbon monoxide in µg/m³; readings store it in mg/m³.
MICROGRAMS_PER_MILLIGRAM = 1000

# Maps each measure to its station feed key and the default used when that key is missing.
FEED_KEYS = {
    "pm25": ("pm25", 35),
    "pm10": ("pm10", 60),
    "o3": ("o3", 20),
    "no2": ("no2", 15),
    "so2": ("so2", 5),
    "co": ("co", 0.5),
    "temperature": ("t", 28),
    "humidity": ("h", 65),
    "pressure": ("p", 1013),
    "wind_speed": ("w", 8),
}
FEED_DEFAULT_AQI = 100

"""Column name groups shared across the library."""

POLLUTANTS = ("pm25", "pm10", "o3", "no2", "so2", "co")
WEATHER = ("temperature", "humidity", "pressure", "wind_speed")
MEASURES = POLLUTANTS + WEATHER
VALUE_COLUMNS = ("aqi", *MEASURES)
COORDINATES = ("latitude", "longitude")
CALENDAR_COLUMNS = (
    "hour",
    "day",
    "month",
    "year",
    "day_of_week",
    "is_weekend",
    "time_of_day",
)
FEATURE_ROW_COLUMNS = ("obs_date", *CALENDAR_COLUMNS, *VALUE_COLUMNS, *COORDINATES)

# Lag offsets and rolling window sizes, both measured in rows.
LAGS = (1, 3, 6, 12, 24)
ROLLING_WINDOWS = (6, 12, 24)

AQI_LAGS = tuple(f"aqi_lag_{lag}h" for lag in LAGS)
AQI_ROLLING_MEANS = tuple(
    f"aqi_rolling_mean_{window_size}h" for window_size in ROLLING_WINDOWS
)
AQI_HISTORY = (
    *AQI_LAGS,
    *AQI_ROLLING_MEANS,
    "aqi_rolling_std_24h",
    "aqi_change_1h",
    "aqi_change_6h",
)

# Model inputs. Pollutants are excluded to avoid target leakage, since AQI is derived from them.
FEATURES = CALENDAR_COLUMNS + WEATHER + AQI_HISTORY

METRICS = ("train_rmse", "train_mae", "train_r2", "test_rmse", "test_mae", "test_r2")


def build_schema_fragment(columns: tuple[str, ...], sql_type: str) -> str:
    """Build a DDL schema fragment that declares all ``columns`` as ``sql_type``."""
    return ", ".join(f"{name} {sql_type}" for name in columns)

"""Per-station views served to the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    inline,
    isnotnull,
    max_by,
    to_date,
    when,
)

from hazeline.columns import VALUE_COLUMNS
from hazeline.functions.aqi import category, urgency
from hazeline.operators.predictions import get_last_saved_records
from hazeline.operators.quality import with_category
from hazeline.operators.reshape import first_row_per_group
from hazeline.operators.trends import aqi_aggregates
from hazeline.period import Period

DASHBOARD_MEASURES = ("pm25", "pm10", "o3", "no2", "humidity")
DASHBOARD_FORECAST_DAYS = (1, 2, 3)


def current_status(readings: DataFrame) -> DataFrame:
    """Return each station's latest reading with a non-null AQI, plus its category and advisory urgency."""
    valid_readings = readings.filter(isnotnull("ts") & isnotnull("aqi"))
    return first_row_per_group(
        valid_readings, ["station_id"], desc("ts"), desc("reading_id")
    ).select(
        *("station_id", "reading_id", "ts", *VALUE_COLUMNS),
        category(col("aqi")).alias("category"),
        urgency(col("aqi")).alias("urgency"),
    )


def shown_hours(hours: DataFrame) -> DataFrame:
    """Select the dashboard columns from hourly rows with a non-null AQI."""
    return hours.filter(isnotnull("aqi")).select(
        "station_id", "ts", "aqi", *DASHBOARD_MEASURES
    )


def get_forecast_categories(records: DataFrame, model_name: str | None) -> DataFrame:
    """Return one model's category for each forecast day, from each station's last saved record."""
    model_predictions = get_last_saved_records(records).select(
        "station_id", inline("all_model_predictions")
    )
    return model_predictions.filter(col("model_name") == model_name).select(
        *("station_id", "model_name"),
        *(
            get("predictions.category", day - 1).alias(f"category_{day}")
            for day in DASHBOARD_FORECAST_DAYS
        ),
    )


def aqi_history(hours: DataFrame, period: Period) -> DataFrame:
    """Return the timestamp and AQI of the hourly rows in ``period`` with a non-null AQI."""
    return hours.filter(isnotnull("aqi") & period.contains()).select(
        "station_id", "ts", "aqi"
    )


def build_dashboard_rows(
    hours: DataFrame, chart_points: DataFrame, period: Period
) -> DataFrame:
    """Build one row per station with its latest hour, statistics over ``period`` and forecast."""
    date_in_period = when(period.contains(), to_date("ts"))
    summary = hours.groupBy("station_id").agg(
        F.max("ts").alias("current_ts"),
        max_by("aqi", "ts").alias("current_aqi"),
        *(max_by(name, "ts").alias(name) for name in DASHBOARD_MEASURES),
        count(date_in_period).alias("record_count"),
        F.min(date_in_period).alias("first_date"),
        F.max(date_in_period).alias("last_date"),
        *aqi_aggregates(when(period.contains(), col("aqi"))),
    )
    forecasts = chart_points.groupBy("station_id").agg(
        *(
            F.max(when(col("point_no") == day_no, col("aqi"))).alias(
                f"forecast_{day_no}"
            )
            for day_no in DASHBOARD_FORECAST_DAYS
        )
    )
    return with_category(summary, "current_aqi").join(forecasts, "station_id", "left")

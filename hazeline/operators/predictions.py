"""Queries on saved forecast records, which contain nested daily predictions for each model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    desc,
    explode,
    get,
    hour,
    isnotnull,
    lit,
    posexplode,
    sequence,
    to_date,
    try_element_at,
    when,
    zeroifnull,
)

from hazeline.functions.aggregates import regression_metrics
from hazeline.functions.aqi import classify_forecast_trend
from hazeline.functions.times import iso_date
from hazeline.functions.values import nan_to_null
from hazeline.operators.quality import with_category
from hazeline.operators.reshape import first_row_per_group, top_n_per_group

FORECAST_HOUR = 12

# Fallback for a chart's first point when the record has no current AQI.
DEFAULT_CURRENT_AQI = 100.0

_MODEL_PREDICTIONS_COLUMN = "all_model_predictions"


def explode_forecast_days(records_df: DataFrame) -> DataFrame:
    """Explode each record into one row per model and day, with zero-based array indexes."""
    return (
        records_df.select(
            "*", posexplode(_MODEL_PREDICTIONS_COLUMN).alias("model_index", "entry")
        )
        .select("*", posexplode("entry.predictions").alias("day_index", "forecast"))
        .select(
            *(name for name in records_df.columns if name != _MODEL_PREDICTIONS_COLUMN),
            *(
                "model_index",
                "day_index",
                "entry.model_name",
                "entry.is_best",
                "forecast.day_no",
            ),
            iso_date(col("forecast.for_date")).alias("for_date"),
            nan_to_null("forecast.aqi").alias("aqi"),
        )
    )


def get_recent_forecast_days(records_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the forecast days of each station's ``count`` most recently generated records."""
    recent_df = top_n_per_group(
        records_df, ["station_id"], [desc("ts"), desc("prediction_id")], count
    )
    return explode_forecast_days(recent_df).select(
        *("prediction_id", "model_index", "day_index", "station_id", "rank_no", "ts"),
        *("model_name", "is_best", "day_no", "for_date", "aqi"),
    )


def get_last_saved_records(records_df: DataFrame) -> DataFrame:
    """Return each station's last saved record, which may not be the last one generated."""
    return first_row_per_group(
        records_df, ["station_id"], desc("saved_at"), desc("prediction_id")
    )


def compute_forecast_trends(records_df: DataFrame) -> DataFrame:
    """Classify each record's AQI trend using its best model, falling back to its first model."""
    model_entry = coalesce(
        _first_element(
            F.filter(_MODEL_PREDICTIONS_COLUMN, lambda entry: entry.is_best)
        ),
        _first_element(_MODEL_PREDICTIONS_COLUMN),
    )
    last_day = try_element_at("entry.predictions", lit(-1))
    return (
        records_df.filter(array_size(_MODEL_PREDICTIONS_COLUMN) > 0)
        .withColumn("entry", model_entry)
        .withColumn("last_aqi", nan_to_null(last_day.aqi))
        .select(
            "prediction_id", "station_id", "entry.model_name", "current_aqi", "last_aqi"
        )
        .withColumn(
            "trend", classify_forecast_trend(col("current_aqi"), col("last_aqi"))
        )
    )


def build_chart_points(records_df: DataFrame, model_name: str) -> DataFrame:
    """Build chart points from each station's last saved record: current AQI, then daily forecasts.

    Falls back to the record's first model if ``model_name`` is missing or has no predictions.
    """
    requested_entry = _first_element(
        F.filter(
            _MODEL_PREDICTIONS_COLUMN, lambda entry: entry.model_name == model_name
        )
    )
    model_entry = when(
        array_size(requested_entry.predictions) > 0, requested_entry
    ).otherwise(_first_element(_MODEL_PREDICTIONS_COLUMN))
    day_count = array_size("entry.predictions")
    prediction = get("entry.predictions", col("point_no") - 1)
    current_point = {
        "point_type": lit("Current"),
        "point_ts": col("saved_at"),
        "aqi": coalesce("current_aqi", lit(DEFAULT_CURRENT_AQI)),
    }
    forecast_point = {
        "point_type": lit("Forecast"),
        "point_ts": iso_date(prediction.for_date).cast("timestamp_ntz"),
        "aqi": zeroifnull(nan_to_null(prediction.aqi)),
    }
    points_df = (
        get_last_saved_records(records_df)
        .withColumn("entry", model_entry)
        .filter(day_count > 0)
        .withColumn("point_no", explode(sequence(lit(0), day_count)))
        .select(
            *("station_id", "point_no", "prediction_id", "entry.model_name"),
            *(
                when(col("point_no") == 0, current_point[name])
                .otherwise(forecast_point[name])
                .alias(name)
                for name in current_point
            ),
        )
    )
    return with_category(points_df)


def get_noon_actuals(hourly_df: DataFrame) -> DataFrame:
    """Return the forecast ground truth: each station's ``actual`` AQI at noon on ``for_date``."""
    return hourly_df.filter(
        (hour("hour_start") == FORECAST_HOUR) & isnotnull("aqi")
    ).select(
        "station_id",
        to_date("hour_start").alias("for_date"),
        col("aqi").alias("actual"),
    )


def compute_forecast_accuracy(records_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Evaluate saved forecasts against the actual noon AQI, per model and forecast horizon."""
    return (
        explode_forecast_days(records_df)
        .dropna(subset=["model_name", "day_no", "aqi"])
        .join(get_noon_actuals(hourly_df), ["station_id", "for_date"])
        .groupBy("model_name", "day_no")
        .agg(
            F.count("*").alias("pair_count"),
            *regression_metrics(col("actual"), col("aqi")),
        )
    )


def _first_element(array_column: Column | str) -> Column:
    return get(array_column, 0)

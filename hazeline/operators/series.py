"""Lags, rolling statistics and gap filling for each station's time series.

Lags and rolling windows are measured in rows, not hours, so gaps and extra readings shift them.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    stddev_samp,
    when,
)

from hazeline.columns import LAGS, MEASURES, ROLLING_WINDOWS, VALUE_COLUMNS
from hazeline.functions.aggregates import regression_metrics
from hazeline.functions.values import count_true
from hazeline.operators.joins import skew_aware_join
from hazeline.operators.ordered import OrderedGroups, forward_backward_fill
from hazeline.operators.partitions import repartition_if_large
from hazeline.operators.quantiles import (
    MEDIAN,
    compute_column_medians,
    compute_station_quantiles,
)
from hazeline.operators.reshape import fill_nulls
from hazeline.storage.scratch import stage

LAGGED_COLUMNS = ("aqi", "pm25", "pm10", "temperature", "humidity")
CHANGE_PERIODS = (1, 6)


def group_by_station(readings: DataFrame) -> OrderedGroups:
    """Group raw readings by station, ordered by timestamp and arrival; drop null timestamps."""
    return OrderedGroups(
        readings.filter(isnotnull("ts")), ["station_id"], ["ts", "reading_id"]
    )


def station_hour_window() -> WindowSpec:
    """Return a window over the hourly series, partitioned by station and ordered by timestamp."""
    return Window.partitionBy("station_id").orderBy("ts")


def lag_columns(window: WindowSpec) -> dict[str, Column]:
    """Build lag expressions for AQI, particulates, temperature and humidity."""
    return {
        f"{name}_lag_{n}h": lag(name, n).over(window)
        for name in LAGGED_COLUMNS
        for n in LAGS
    }


def rolling_columns(window: WindowSpec) -> dict[str, Column]:
    """Build AQI changes and rolling means and standard deviations that end at the current row."""
    aggregates = {
        "aqi_rolling_mean": avg("aqi"),
        "aqi_rolling_std": stddev_samp("aqi"),
        "pm25_rolling_mean": avg("pm25"),
    }
    rolling_cols = {
        f"{name}_{window_size}h": aggregate.over(window.rowsBetween(1 - window_size, 0))
        for name, aggregate in aggregates.items()
        for window_size in ROLLING_WINDOWS
    }
    change_cols = {
        f"aqi_change_{n}h": col("aqi") - lag("aqi", n).over(window)
        for n in CHANGE_PERIODS
    }
    return rolling_cols | change_cols


def with_lags(readings: DataFrame) -> DataFrame:
    """Add the lag columns, dropping readings with a null timestamp."""
    return group_by_station(readings).look_back(max(LAGS), lag_columns)


def with_rolling(readings: DataFrame) -> DataFrame:
    """Add the rolling columns, dropping readings with a null timestamp."""
    return group_by_station(readings).look_back(max(ROLLING_WINDOWS), rolling_columns)


def fill_gaps(readings: DataFrame) -> DataFrame:
    """Forward-fill, then backward-fill each measure per station, and fill remaining nulls with 0."""
    with_null_counts = readings.withColumn(
        "filled_count", count_true([isnull(m) for m in MEASURES])
    )
    return fill_nulls(
        group_by_station(with_null_counts).fill(MEASURES), dict.fromkeys(MEASURES, 0)
    )


def fill_with_medians(readings: DataFrame) -> DataFrame:
    """Impute null measures with the station's median, falling back to the network-wide median."""
    pivot_aggs = [
        F.max(when(col("column_no") == column_no, col("median"))).alias(
            f"median_{name}"
        )
        for column_no, name in enumerate(MEASURES)
    ]
    long_medians = compute_station_quantiles(readings, MEASURES, MEDIAN)
    station_medians = stage(long_medians.groupBy("station_id").agg(*pivot_aggs))
    network_medians = compute_column_medians(readings, MEASURES)
    return (
        skew_aware_join(readings, station_medians, ["station_id"], "reading_id")
        .withColumns(
            {
                m: coalesce(m, f"median_{m}", lit(network_medians.get(m)))
                for m in MEASURES
            }
        )
        .select(*readings.columns)
    )


def build_wide_features(hourly_df: DataFrame) -> DataFrame:
    """Add all lag and rolling columns to the hourly series and fill nulls, using a single sort."""
    window = station_hour_window()
    filled_cols = {name: forward_backward_fill(name, window) for name in MEASURES}
    feature_cols = filled_cols | lag_columns(window) | rolling_columns(window)
    series = repartition_if_large(
        hourly_df.select("station_id", "ts", *VALUE_COLUMNS), ["station_id"]
    )
    wide_df = series.withColumns(feature_cols)
    return fill_nulls(wide_df, dict.fromkeys(("aqi", *feature_cols), 0))


def compute_persistence_metrics(hourly_df: DataFrame) -> DataFrame:
    """Evaluate the persistence baseline per station: predict each hour's AQI from the previous row."""
    return (
        hourly_df.withColumn("previous", lag("aqi").over(station_hour_window()))
        .dropna(subset=["aqi", "previous"])
        .groupBy("station_id")
        .agg(
            count("*").alias("pair_count"),
            *regression_metrics(col("aqi"), col("previous")),
        )
    )

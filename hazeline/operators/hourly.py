"""Downsample raw readings to the hourly series, with one row per station and clock hour.

However often a station reports, its series has at most 8,784 rows a year. Operators on the series
can therefore use plain windows partitioned by station, unlike operators on raw readings.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    extract,
    isnotnull,
    isnull,
    lit,
    max_by,
    to_date,
    zeroifnull,
)

from hazeline.columns import COORDINATES, VALUE_COLUMNS
from hazeline.functions.times import calendar_fields, hour_start
from hazeline.operators.joins import join_with_bounded_partitions, skew_aware_join
from hazeline.operators.partitions import repartition_if_large
from hazeline.operators.reshape import first_row_per_group, top_n_per_group
from hazeline.period import Period
from hazeline.storage.scratch import stage

HOUR_KEY = ("station_id", "hour_start")

# Minimum number of hourly rows for each use case, and the lookback in days they must fall within.
MIN_TRAINING_ROWS = 100
MIN_EXPLAINED_ROWS, EXPLAINED_DAYS = 100, 30
MIN_HISTORY_ROWS, HISTORY_DAYS = 24, 2


class HourSource(Protocol):
    """Loads the hourly series, limited to ``period`` if given, excluding stations in ``without``."""

    def __call__(
        self, period: Period | None, without: DataFrame | None = None
    ) -> DataFrame: ...


def exclude_stations(df: DataFrame, without: DataFrame | None) -> DataFrame:
    """Filter out the rows of stations listed in ``without``."""
    return df if without is None else df.join(without, "station_id", "left_anti")


def deduplicate_readings(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the last reading to arrive per key, including its null values, and count ``arrivals``.

    An existing ``arrivals`` column is summed, so results can be merged by a second call.
    """
    return _aggregate_latest_readings(
        repartition_if_large(readings.filter(isnotnull("ts")), keys), keys
    )


def _aggregate_latest_readings(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    non_key_columns = [
        name for name in ("ts", "reading_id", *VALUE_COLUMNS) if name not in keys
    ]
    arrival_count = (
        F.sum("arrivals") if "arrivals" in readings.columns else F.count("*")
    )
    return (
        readings.filter(isnotnull("ts"))
        .groupBy(*keys)
        .agg(
            *(max_by(c, "reading_id").alias(c) for c in non_key_columns),
            arrival_count.alias("arrivals")
        )
    )


def hourly_series(
    readings: DataFrame, period: Period | None = None, without: DataFrame | None = None
) -> DataFrame:
    """Keep the last arrival per station and hour in ``period``, excluding stations in ``without``."""
    readings = exclude_stations(readings, without)
    if period:
        # Prune the scan to whole hours and apply the exact filter afterwards: which reading is
        # kept for a boundary hour is only known after deduplication.
        pruned_df = readings.filter(period.whole_hours().contains())
        return hourly_series(pruned_df).filter(period.contains())
    return deduplicate_readings(
        readings.withColumn("hour_start", hour_start()), HOUR_KEY
    )


def to_feature_rows(readings: DataFrame, stations: DataFrame | None) -> DataFrame:
    """Add ``obs_date``, the calendar fields and, given ``stations``, the station's coordinates."""
    features_df = readings.withColumns(
        {"obs_date": to_date("ts"), **calendar_fields(col("ts"))}
    )
    if stations is None:
        return features_df
    coordinates_df = stations.select("station_id", *COORDINATES)
    if "hour_start" in features_df.columns:
        # An hourly series has no skewed station keys.
        return join_with_bounded_partitions(features_df, coordinates_df, ["station_id"])
    return skew_aware_join(features_df, coordinates_df, ["station_id"], "ts")


def current_hours(written: DataFrame) -> DataFrame:
    """Return the feature row from the latest load for each station and hour.

    A row with a null ``ts`` is a tombstone: it retracts the rows that earlier polls wrote for that
    hour.
    """
    latest_first = Window.partitionBy(*HOUR_KEY).orderBy(desc("load_id"))
    is_retracted = isnotnull("poll_id") & F.max(isnull("ts")).over(latest_first)
    partitioned_df = repartition_if_large(written, HOUR_KEY)
    active_df = partitioned_df.withColumn("withdrawn", is_retracted).filter(
        ~col("withdrawn")
    )
    return first_row_per_group(active_df, HOUR_KEY, desc("load_id"))


def merged_arrivals(written: DataFrame) -> DataFrame:
    """Merge per-batch hourly series into one, deduplicating batches that were written twice."""
    return _aggregate_latest_readings(
        written.drop("load_id").repartition(*HOUR_KEY).distinct(), HOUR_KEY
    )


def get_recent_hours(
    load_hours: HourSource,
    period: Period,
    filter_usable: Callable[[DataFrame], DataFrame] = lambda df: df,
    at_least: int = 1,
) -> DataFrame:
    """Return usable hours in ``period``, plus earlier ones for stations short of ``at_least`` rows.

    Only those stations' earlier history is shuffled. The lookback is unbounded, so a station is
    included however long ago it last reported.
    """
    recent_df = stage(filter_usable(load_hours(period)))
    covered_stations_df = (
        recent_df.groupBy("station_id").count().filter(col("count") >= at_least)
    )
    earlier_df = load_hours(period.before(), without=stage(covered_stations_df))
    return recent_df.unionByName(
        get_latest_hours(filter_usable(earlier_df), at_least).drop("rank_no")
    )


def get_latest_hours(hourly_df: DataFrame, count: int = 1) -> DataFrame:
    """Return each station's latest ``count`` hourly rows, with ``rank_no`` 1 for the newest."""
    return top_n_per_group(hourly_df, ["station_id"], [desc("ts")], count)


def compute_store_statistics(
    hourly_df: DataFrame, stations: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each station's row count, time range and whether it has enough data per use case."""

    def count_recent_rows(days: int) -> Column:
        return count_if(Period.ending(as_of, days).contains())

    time_span = F.max("ts") - F.min("ts")
    return (
        hourly_df.select("station_id", "ts")
        .unionByName(stations.select("station_id"), allowMissingColumns=True)
        .groupBy("station_id")
        .agg(
            F.count("ts").alias("total_records"),
            F.min("ts").alias("oldest_record"),
            F.max("ts").alias("newest_record"),
            zeroifnull(extract(lit("DAY"), time_span)).alias("date_range_days"),
            (F.count("ts") >= MIN_TRAINING_ROWS).alias("can_train"),
            (count_recent_rows(EXPLAINED_DAYS) >= MIN_EXPLAINED_ROWS).alias(
                "can_explain"
            ),
            (count_recent_rows(HISTORY_DAYS) >= MIN_HISTORY_ROWS).alias("has_history"),
        )
    )

"""AQI trends over time, computed from raw readings or the hourly series.

Rows are first aggregated by station and day, hour or month; windows run only over those aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    floor,
    hour,
    isnotnull,
    min_by,
    row_number,
    struct,
    to_date,
    try_divide,
    when,
)

from hazeline.functions.aggregates import sample_deviation
from hazeline.functions.aqi import CATEGORY_UPPER_BOUNDS
from hazeline.functions.times import MONTHS, WEEKDAYS
from hazeline.functions.values import lookup_by_index
from hazeline.operators.ordered import OrderedGroups
from hazeline.operators.reshape import explode_rows, top_n_per_group

DAILY_POLLUTANTS = ("pm25", "pm10", "no2", "so2")


def daily_summary(readings: DataFrame) -> DataFrame:
    """Compute AQI statistics and pollutant means for each station and day that has readings."""
    return (
        readings.filter(isnotnull("ts"))
        .groupBy("station_id", to_date("ts").alias("obs_date"))
        .agg(
            F.count("*").alias("record_count"),
            *aqi_aggregates(col("aqi")),
            *(avg(name).alias(f"mean_{name}") for name in DAILY_POLLUTANTS),
        )
    )


def aqi_aggregates(aqi: Column) -> list[Column]:
    """Build the aggregate expressions ``mean_aqi``, ``min_aqi``, ``max_aqi`` and ``std_aqi``."""
    agg_funcs = {"mean": avg, "min": F.min, "max": F.max, "std": sample_deviation}
    return [agg_func(aqi).alias(f"{name}_aqi") for name, agg_func in agg_funcs.items()]


def daily_extremes(daily_df: DataFrame) -> DataFrame:
    """Find each station's highest and lowest AQI days in a daily summary; ties go to the earliest."""
    mean = col("mean_aqi")
    return (
        daily_df.filter(mean.isNotNull())
        .groupBy("station_id")
        .agg(
            F.count("*").alias("day_count"),
            avg(mean).alias("mean_of_daily_means"),
            F.max(mean).alias("highest_mean"),
            min_by("obs_date", struct(-mean, "obs_date")).alias("highest_date"),
            F.min(mean).alias("lowest_mean"),
            min_by("obs_date", struct(mean, "obs_date")).alias("lowest_date"),
            avg("std_aqi").alias("mean_daily_std"),
        )
    )


def moving_average(daily_df: DataFrame, window_size: int = 7) -> DataFrame:
    """Average the last ``window_size`` means of a daily summary; null unless all are present."""
    trailing_window = (
        Window.partitionBy("station_id")
        .orderBy("obs_date")
        .rowsBetween(1 - window_size, 0)
    )
    is_full_window = F.count("mean_aqi").over(trailing_window) == window_size
    return daily_df.select(
        "station_id",
        "obs_date",
        col("mean_aqi").alias("daily_mean"),
        when(is_full_window, avg("mean_aqi").over(trailing_window)).alias(
            "moving_average"
        ),
    )


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Compute each station's mean AQI by hour of day, with a band of one standard deviation.

    ``is_peak`` and ``is_best`` flag the hours with the highest and lowest mean.
    """
    mean, stddev = col("mean_aqi"), col("std_aqi")
    return (
        _drop_null_ts_or_aqi(readings)
        .groupBy("station_id", hour("ts").alias("hour"))
        .agg(
            F.count("*").alias("value_count"),
            avg("aqi").alias("mean_aqi"),
            sample_deviation("aqi").alias("std_aqi"),
        )
        .withColumns(
            {
                "band_low": mean - stddev,
                "band_high": mean + stddev,
                "is_peak": _is_first_in_group(["station_id"], mean.desc(), "hour"),
                "is_best": _is_first_in_group(["station_id"], mean, "hour"),
            }
        )
    )


def weekday_month_profile(readings: DataFrame) -> DataFrame:
    """Compute each station's mean AQI by weekday and by month, flagging the worst and best of each."""
    daily_totals = (
        _drop_null_ts_or_aqi(readings)
        .groupBy("station_id", to_date("ts").alias("obs_date"))
        .agg(F.count("*").alias("count"), F.sum("aqi").alias("sum"))
    )
    weekday = F.weekday("obs_date")
    month = F.month("obs_date")
    periods = [
        {
            "period_kind": "weekday",
            "period_no": weekday,
            "period_name": lookup_by_index(WEEKDAYS, weekday),
        },
        {
            "period_kind": "month",
            "period_no": month,
            "period_name": lookup_by_index(MONTHS, month - 1),
        },
    ]
    partition_keys = ["station_id", "period_kind"]
    return (
        daily_totals.select("*", explode_rows(periods))
        .groupBy(*partition_keys, "period_no", "period_name")
        .agg(
            F.sum("count").alias("value_count"),
            (F.sum("sum") / F.sum("count")).alias("mean_aqi"),
        )
        .withColumn(
            "is_worst",
            _is_first_in_group(partition_keys, desc("mean_aqi"), "period_no"),
        )
        .withColumn(
            "is_best", _is_first_in_group(partition_keys, "mean_aqi", "period_no")
        )
    )


def half_split_trend(
    readings: DataFrame, order: Sequence[str] = ("ts", "reading_id")
) -> DataFrame:
    """Classify each station's trend by comparing the mean AQI of the older and newer half of its rows."""
    timestamped_df = readings.filter(isnotnull("ts")).select(
        "station_id", *order, "aqi"
    )
    is_first_half = col("rows_before") < floor(col("rows_in_group") / 2)
    first_mean = col("first_mean")
    second_mean = col("second_mean")
    return (
        OrderedGroups(timestamped_df, ["station_id"], order)
        .positions()
        .groupBy("station_id")
        .agg(
            F.count("*").alias("record_count"),
            avg(when(is_first_half, col("aqi"))).alias("first_mean"),
            avg(when(~is_first_half, col("aqi"))).alias("second_mean"),
        )
        .withColumn(
            "trend",
            when(second_mean > first_mean, "Increasing").otherwise("Decreasing"),
        )
        .withColumn(
            "change_percent", try_divide(100 * (second_mean - first_mean), first_mean)
        )
    )


def hazardous_periods(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return each station's earliest hazardous readings, with counts for the three worst categories."""
    *_, unhealthy, very_unhealthy, hazardous = (
        col("aqi") > bound for bound in CATEGORY_UPPER_BOUNDS
    )
    unhealthy_readings = readings.filter(isnotnull("ts") & unhealthy)
    category_counts = unhealthy_readings.groupBy("station_id").agg(
        count_if(hazardous).alias("hazardous_count"),
        count_if(very_unhealthy & ~hazardous).alias("very_unhealthy_count"),
        count_if(~very_unhealthy).alias("unhealthy_count"),
    )
    return (
        top_n_per_group(
            unhealthy_readings.filter(hazardous),
            ["station_id"],
            ["ts", "reading_id"],
            count,
        )
        .select("station_id", "rank_no", "reading_id", "ts", "aqi")
        .join(category_counts, "station_id")
    )


def _drop_null_ts_or_aqi(readings: DataFrame) -> DataFrame:
    return readings.filter(isnotnull("ts") & isnotnull("aqi"))


def _is_first_in_group(keys: Sequence[str], *order: Column | str) -> Column:
    return row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1

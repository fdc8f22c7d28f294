"""Build the weekly exploratory analysis report from a year of hourly data."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from hazeline.columns import VALUE_COLUMNS
from hazeline.functions.aqi import CATEGORY_UPPER_BOUNDS
from hazeline.operators import distributions, trends
from hazeline.operators.hourly import HourSource
from hazeline.operators.partitions import repartition_if_large
from hazeline.period import Period
from hazeline.plans.runs import tracked_run
from hazeline.session import run_concurrently, union_all
from hazeline.storage.scratch import stage
from hazeline.storage.warehouse import Warehouse

REPORT_DAYS = 365

_REPORT_TABLE_BUILDERS = {
    "summary": distributions.describe,
    "boxplot": distributions.aqi_boxplot,
    "half_split_trend": partial(trends.half_split_trend, order=["ts"]),
    "missing_counts": distributions.missing_counts,
    "categories": distributions.category_distribution,
    "hazardous_periods": trends.hazardous_periods,
    "histogram": distributions.aqi_histogram,
    "pollutant_correlations": distributions.pollutant_correlations,
    "correlation_matrix": distributions.correlation_matrix,
    "days": trends.daily_summary,
    "daily_extremes": lambda df: trends.daily_extremes(trends.daily_summary(df)),
    "moving_average": lambda df: trends.moving_average(trends.daily_summary(df)),
    "hour_profile": trends.hourly_profile,
    "weekday_month_profile": trends.weekday_month_profile,
}
_KEY_METRIC_COLUMNS = (
    *(
        "record_count",
        "first_ts",
        "last_ts",
        "mean_aqi",
        "median_aqi",
        "hazardous_count",
    ),
    *("worst_date", "peak_hour", "worst_day_of_week", "worst_month", "trend"),
)


def run_exploration(
    warehouse: Warehouse,
    hour_source: HourSource,
    as_of: datetime,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Write all exploratory tables to a report folder and return each station's key metrics."""
    with tracked_run(warehouse, "exploration") as run, run.step("report"):
        report = warehouse.report(run.job, run.run_id)
        run.note(folder=report.folder)
        period = Period.ending(as_of, days)
        source_df = hour_source(period).select(
            "station_id", "ts", "reading_id", *VALUE_COLUMNS
        )
        # Co-locate each station's rows in one file so each aggregation task holds few groups.
        hourly_df = stage(repartition_if_large(source_df, ["station_id"]))
        tables = run_concurrently(
            warehouse.spark,
            lambda name: report.table(name, _REPORT_TABLE_BUILDERS[name](hourly_df)),
            _REPORT_TABLE_BUILDERS,
        )
        key_metrics = report.table(
            "headlines",
            _aggregate_key_metrics(
                hourly_df, dict(zip(_REPORT_TABLE_BUILDERS, tables))
            ),
        )
    return key_metrics


def _aggregate_key_metrics(
    hourly_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Combine key metrics into one row per station, using a union and an aggregation to avoid joins."""

    def select_metric(
        table: str, column: str, alias: str, condition: Column | str = "true"
    ) -> DataFrame:
        return (
            tables[table]
            .filter(condition)
            .select("station_id", col(column).alias(alias))
        )

    def is_worst_period(period_kind: str) -> Column:
        return col("is_worst") & (col("period_kind") == period_kind)

    metric_dfs = [
        hourly_df.groupBy("station_id").agg(
            count("*").alias("record_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            avg("aqi").alias("mean_aqi"),
            count_if(col("aqi") > CATEGORY_UPPER_BOUNDS[-1]).alias("hazardous_count"),
        ),
        select_metric("boxplot", "q50", "median_aqi"),
        select_metric("daily_extremes", "highest_date", "worst_date"),
        select_metric("hour_profile", "hour", "peak_hour", "is_peak"),
        select_metric(
            "weekday_month_profile",
            "period_no",
            "worst_day_of_week",
            is_worst_period("weekday"),
        ),
        select_metric(
            "weekday_month_profile",
            "period_no",
            "worst_month",
            is_worst_period("month"),
        ),
        select_metric("half_split_trend", "trend", "trend"),
    ]
    return (
        union_all(metric_dfs)
        .groupBy("station_id")
        .agg(*(F.max(c).alias(c) for c in _KEY_METRIC_COLUMNS))
    )

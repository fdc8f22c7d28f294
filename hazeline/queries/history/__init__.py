"""Queries for hourly history and backfills."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.columns import FEATURE_ROW_COLUMNS
from hazeline.operators import history
from hazeline.operators.hourly import HOUR_KEY
from hazeline.plans.backfill import BACKFILL_DAYS, run_backfill, with_merge_outcome
from hazeline.plans.ingest import upsert_readings
from hazeline.plans.runs import JobFailed
from hazeline.queries import inputs
from hazeline.queries.inputs import AS_OF
from hazeline.sources.history import (
    filter_air_hours,
    explode_air_entries,
    parse_weather_hours,
)
from hazeline.sources.tables import LandingZone


def air_history_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Parse air quality history into one row per request and valid hour, excluding future hours."""
    return filter_air_hours(
        explode_air_entries(inputs.table(spark, folder, "air_history"))
    )


def weather_history_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Parse weather history into one row per request and distinct timestamp."""
    return parse_weather_hours(inputs.table(spark, folder, "weather_history"))


def history_merge_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Join air quality and weather history into complete readings."""
    return history.build_history_records(
        air_history_hours(spark, folder), weather_history_hours(spark, folder)
    )


def history_daily_average(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the provider's history into daily AQI and PM2.5 averages per station."""
    return history.compute_daily_averages(air_history_hours(spark, folder))


def backfill_chunk_plan(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Plan each station's 90-day backfill requests and flag the chunks with missing hours."""
    chunks = history.plan_chunks(as_of.date(), BACKFILL_DAYS)
    stations_df = inputs.table(spark, folder, "stations")
    return history.compute_chunk_coverage(
        stations_df, inputs.readings(spark, folder), chunks
    )


def backfill_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize what a backfill would read, skip and store per station, without writing."""
    return history.summarize_requests(
        explode_air_entries(inputs.table(spark, folder, "air_history"))
    )


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a feature store from all history in the landing zone and return its rows."""
    warehouse = inputs.scratch_warehouse(spark)
    with suppress(JobFailed):
        run_backfill(warehouse, LandingZone(spark, folder))
    return warehouse.features.read().select(
        *HOUR_KEY, "ts", "request_id", *FEATURE_ROW_COLUMNS
    )


def history_backfill_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the readings, merge in the history and return each hour with its merge outcome."""
    warehouse = inputs.scratch_warehouse(spark)
    landing = LandingZone(spark, folder)
    upsert_readings(warehouse, landing.read("readings"), landing.read("stations"))
    pre_merge_df = warehouse.features.read()
    with suppress(JobFailed):
        run_backfill(warehouse, landing, keep_existing=True)
    merged_df = with_merge_outcome(warehouse.features.read(), pre_merge_df)
    return merged_df.select(
        *HOUR_KEY, "ts", "request_id", "outcome", *FEATURE_ROW_COLUMNS
    )

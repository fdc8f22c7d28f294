"""Queries that ingest poll responses and readings into the hourly feature store."""

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazeline.columns import COORDINATES, FEATURE_ROW_COLUMNS, VALUE_COLUMNS
from hazeline.operators import hourly, polls
from hazeline.operators.quality import REQUIRED_COLUMNS
from hazeline.period import Period
from hazeline.plans import ingest
from hazeline.plans.runs import JobFailed, Run
from hazeline.queries import inputs
from hazeline.queries.inputs import AS_OF
from hazeline.session import union_all
from hazeline.sources.polls import (
    parse_air_responses,
    parse_feed_responses,
    parse_weather_responses,
)
from hazeline.sources.tables import LandingZone

DEFAULT_RANGE_DAYS = 120


def current_air_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the grid provider's air and weather responses into one cleaned reading per poll."""
    air_df = parse_air_responses(inputs.table(spark, folder, "air_polls"))
    weather_df = parse_weather_responses(inputs.table(spark, folder, "weather_polls"))
    return polls.build_grid_readings(union_all([air_df, weather_df]))


def feed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse station feed responses into one reading per poll, with a validated AQI."""
    responses_df = (
        parse_feed_responses(inputs.table(spark, folder, "feed_polls"))
        .filter("usable")
        .distinct()
    )
    return (
        polls.with_station_metadata(
            responses_df, inputs.table(spark, folder, "stations")
        )
        .withColumnRenamed("fetched_at", "ts")
        .select(
            "poll_id", "station_id", "ts", *VALUE_COLUMNS, "station_name", *COORDINATES
        )
    )


def source_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return one reading per poll, using grid data to fill in or replace a missing station feed."""
    return polls.extract_readings(ingest.read_landed_polls(LandingZone(spark, folder)))


def poll_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Log each poll's ingest step statuses and missing data, and return the log."""
    warehouse = inputs.scratch_warehouse(spark)
    ingest.log_polls(
        warehouse,
        ingest.read_landed_polls(LandingZone(spark, folder)),
        Run("polls").run_id,
    )
    return warehouse.poll_runs.read().drop("run_id")


def hourly_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a feature store with the readings, run the hourly ingest and return the stored rows."""
    warehouse = inputs.scratch_warehouse(spark)
    landing = LandingZone(spark, folder)
    ingest.upsert_readings(
        warehouse, landing.read("readings"), landing.read("stations")
    )
    with suppress(JobFailed):
        ingest.run_hourly_ingest(warehouse, landing)
    return warehouse.features.read().select(
        *hourly.HOUR_KEY, "ts", "poll_id", *FEATURE_ROW_COLUMNS
    )


def hourly_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the readings into an empty feature store (last arrival wins) and return its rows."""
    warehouse = inputs.scratch_warehouse(spark)
    ingest.upsert_readings(warehouse, inputs.readings(spark, folder))
    return warehouse.features.read().select(
        *hourly.HOUR_KEY, "ts", "reading_id", *VALUE_COLUMNS
    )


def dedup_last_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by station and timestamp, keeping the last arrival and counting deliveries."""
    latest_df = hourly.deduplicate_readings(
        inputs.readings(spark, folder), ["station_id", "ts"]
    )
    return latest_df.withColumnRenamed("arrivals", "deliveries")


def feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return complete readings enriched with calendar fields and station coordinates."""
    complete_df = inputs.readings(spark, folder).dropna(subset=list(REQUIRED_COLUMNS))
    features_df = hourly.to_feature_rows(
        complete_df, inputs.table(spark, folder, "stations")
    )
    return features_df.select("reading_id", "station_id", "ts", *FEATURE_ROW_COLUMNS)


def feature_range_read(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    days: int = DEFAULT_RANGE_DAYS,
    bounds: Period | None = None,
) -> DataFrame:
    """Return the hourly rows within ``bounds``, defaulting to the last ``days`` days."""
    period = bounds or Period.ending(as_of, days)
    return inputs.hours(spark, folder, period).select(
        "station_id", "ts", *VALUE_COLUMNS
    )


def latest_features(
    spark: SparkSession, folder: str, count: int = 1, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each station's latest feature rows; ``as_of`` sets the initial lookback window."""
    lookback_period = Period(
        as_of - timedelta(days=hourly.HISTORY_DAYS, hours=count), datetime.max
    )
    recent_df = hourly.get_recent_hours(
        inputs.hour_source(spark, folder), lookback_period, at_least=count
    )
    latest_df = hourly.get_latest_hours(recent_df, count)
    features_df = hourly.to_feature_rows(
        latest_df, inputs.table(spark, folder, "stations")
    )
    return features_df.select("station_id", "rank_no", "ts", *FEATURE_ROW_COLUMNS)


def store_statistics(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each station's row count, time range and readiness for training and forecasting."""
    stations_df = inputs.table(spark, folder, "stations")
    return hourly.compute_store_statistics(
        inputs.hours(spark, folder), stations_df, as_of
    )

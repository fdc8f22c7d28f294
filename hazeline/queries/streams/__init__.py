"""Streaming queries that process all available input files and return the stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazeline.columns import FEATURE_ROW_COLUMNS
from hazeline.operators.hourly import HOUR_KEY
from hazeline.plans.ingest import ingest_polls
from hazeline.queries import inputs
from hazeline.sources.tables import LandingZone
from hazeline.storage.warehouse import Warehouse
from hazeline.streaming import polls, readings
from hazeline.streaming.runner import StreamRunner


def _run_stream(
    stream_fn: Callable[[StreamRunner], None], spark: SparkSession, folder: str
) -> Warehouse:
    warehouse = inputs.scratch_warehouse(spark)
    stream_fn(StreamRunner(warehouse, LandingZone(spark, folder)))
    return warehouse


def hourly_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream poll responses into the feature store and return its rows."""
    feature_store = _run_stream(ingest_polls, spark, folder).features
    return feature_store.read().select(*HOUR_KEY, "ts", "poll_id", *FEATURE_ROW_COLUMNS)


def stream_air_weather_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each air response to its poll's weather response, within a two-hour window."""
    return polls.read_air_with_weather(
        _run_stream(polls.pair_air_with_weather, spark, folder)
    )


def stream_hourly_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last reading received per station and hour, including late-arriving data."""
    return _run_stream(
        readings.keep_hourly_latest, spark, folder
    ).hourly_arrivals.read()


def stream_dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered readings in the stream."""
    return _run_stream(
        readings.pass_distinct_readings, spark, folder
    ).distinct_readings.read()


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for incoming readings, with a six-hour cooldown per station and level."""
    alerts_table = _run_stream(readings.alert_on_readings, spark, folder).alerts
    return alerts_table.read().drop("poll_id", "message")

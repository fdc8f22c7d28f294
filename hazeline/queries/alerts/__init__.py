"""Queries for health alerts and alert logs."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import alerts
from hazeline.plans.alerting import run_alert_monitor
from hazeline.queries import inputs
from hazeline.sources.alert_logs import parse_log_entries
from hazeline.sources.tables import LandingZone


def alert_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alert level, alert flag and advisory message for each reading with an AQI."""
    readings = inputs.readings(spark, folder).select("reading_id", "station_id", "aqi")
    return alerts.with_advisory_message(alerts.with_alert_level(readings))


def alert_cooldown(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full history to find which alerts fire and which the 6-hour cooldown suppresses."""
    return alerts.replay_cooldown(inputs.readings(spark, folder))


def alert_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Check every poll's AQI, log the alerts that fire and return the alert log."""
    warehouse = inputs.scratch_warehouse(spark)
    run_alert_monitor(warehouse, LandingZone(spark, folder))
    return warehouse.alerts.read().drop("reading_id")


def alert_log_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the text alert logs into one row per alert."""
    return parse_log_entries(inputs.table(spark, folder, "alert_logs"))


def alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's log file count, alert count and time of the last logged alert."""
    entries = parse_log_entries(
        inputs.table(spark, folder, "alert_logs"), keep_empty_files=True
    )
    return alerts.summarize_alert_logs(entries)

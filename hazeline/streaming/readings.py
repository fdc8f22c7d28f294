"""Streaming queries over the readings table."""

from pyspark.sql.functions import isnotnull

from hazeline.columns import VALUE_COLUMNS
from hazeline.operators.alerts import get_alert_candidates
from hazeline.operators.hourly import hourly_series
from hazeline.plans.alerting import raise_alerts
from hazeline.streaming.runner import StreamRunner


def keep_hourly_latest(runner: StreamRunner) -> None:
    """Upsert the latest arrival and arrival count per station and hour into ``hourly_arrivals``."""
    table = runner.warehouse.hourly_arrivals
    readings_df = runner.source("readings")
    runner.run(
        "hourly_latest",
        readings_df,
        lambda batch_df: table.append(hourly_series(batch_df)),
    )


def pass_distinct_readings(runner: StreamRunner) -> None:
    """Deduplicate readings into ``distinct_readings``; corrections are kept as separate rows."""
    dedup_keys = ["station_id", "ts", *VALUE_COLUMNS]
    readings_df = runner.source("readings").filter(isnotnull("ts")).select(*dedup_keys)
    table = runner.warehouse.distinct_readings
    runner.run(
        "distinct_readings",
        readings_df,
        lambda batch_df: table.append_new(batch_df.distinct(), dedup_keys),
    )


def alert_on_readings(runner: StreamRunner) -> None:
    """Log alerts for readings in arrival order. Input files must land in that same order."""
    candidates_df = get_alert_candidates(runner.source("readings"), "reading_id")
    runner.run(
        "alerts",
        candidates_df,
        lambda batch_df: raise_alerts(runner.warehouse, batch_df, ["reading_id"]),
    )

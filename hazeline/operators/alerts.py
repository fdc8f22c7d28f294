"""Health alerts: level classification, cooldown suppression and log summaries."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    max_by,
    struct,
    when,
    window,
    zeroifnull,
)

from hazeline.functions.aqi import ALERT_THRESHOLD, format_advisory, alert_level
from hazeline.operators.cooldown import apply_cooldown
from hazeline.operators.joins import skew_aware_join
from hazeline.storage.scratch import stage

COOLDOWN_HOURS = 6
COOLDOWN = timedelta(hours=COOLDOWN_HOURS)
ALERT_KEY = ["station_id", "alert_level"]


def with_alert_level(readings_df: DataFrame) -> DataFrame:
    """Drop readings with a null AQI and add ``alert_level`` and ``should_alert``."""
    aqi = col("aqi")
    return readings_df.filter(aqi.isNotNull()).withColumns(
        {"alert_level": alert_level(aqi), "should_alert": aqi >= ALERT_THRESHOLD}
    )


def with_advisory_message(alerts_df: DataFrame) -> DataFrame:
    """Add the advisory ``message`` for each row's level and AQI."""
    return alerts_df.withColumn(
        "message", format_advisory(col("alert_level"), col("aqi"))
    )


def get_alert_candidates(readings_df: DataFrame, id_column: str) -> DataFrame:
    """Return the readings that would trigger an alert if there were no cooldown."""
    return (
        with_alert_level(readings_df)
        .filter(col("should_alert") & isnotnull("ts"))
        .select(id_column, "station_id", "ts", "aqi", "alert_level")
    )


def get_new_alerts(
    candidates_df: DataFrame, order: Sequence[str], alert_log_df: DataFrame
) -> DataFrame:
    """Return the candidates that fire when processed in ``order``, given the alerts already logged.

    Previously processed candidates do not fire again, so reruns are idempotent.
    """
    cooldowns_df = alert_log_df.groupBy(*ALERT_KEY).agg(
        (F.max("ts") + COOLDOWN).alias("silent_until")
    )
    eligible_df = (
        skew_aware_join(candidates_df, cooldowns_df, ALERT_KEY, order[-1])
        .filter(isnull("silent_until") | (col("ts") > col("silent_until")))
        .select(*candidates_df.columns)
    )
    return with_advisory_message(
        apply_cooldown(eligible_df, ALERT_KEY, order, COOLDOWN)
    )


def replay_cooldown(readings_df: DataFrame) -> DataFrame:
    """Return every historical candidate with a ``fired`` flag and the prior ``last_fired_ts``."""
    candidates_df = stage(get_alert_candidates(readings_df, "reading_id"))
    time_bucket = window("ts", f"{COOLDOWN_HOURS} hours")
    # Bucketed range join: each cooldown overlaps two buckets of its own length, and each candidate
    # falls in exactly one cooldown.
    cooldowns_df = (
        apply_cooldown(candidates_df, ALERT_KEY, ["ts", "reading_id"], COOLDOWN)
        .withColumn(
            "previous_ts", lag("ts").over(Window.partitionBy(*ALERT_KEY).orderBy("ts"))
        )
        .withColumn("slots", time_bucket)
        .select(
            *ALERT_KEY,
            explode(array("slots.start", "slots.end")).alias("slot"),
            col("reading_id").alias("fired_id"),
            col("ts").alias("fired_ts"),
            "previous_ts",
        )
    )
    is_fired = col("reading_id") == col("fired_id")
    fired_ts = col("fired_ts")
    return (
        candidates_df.withColumn("slot", time_bucket.start)
        .join(cooldowns_df, [*ALERT_KEY, "slot"])
        .filter(col("ts").between(fired_ts, fired_ts + COOLDOWN))
        .select(
            *candidates_df.columns,
            is_fired.alias("fired"),
            when(is_fired, col("previous_ts"))
            .otherwise(fired_ts)
            .alias("last_fired_ts"),
        )
    )


def alert_totals(alert_log_df: DataFrame) -> DataFrame:
    """Return each station's alert count and latest alert timestamp."""
    return alert_log_df.groupBy("station_id").agg(
        count("*").alias("total_alerts"), F.max("ts").alias("last_alert")
    )


def summarize_alert_logs(entries_df: DataFrame) -> DataFrame:
    """Return each station's file count, alert count and last-written alert timestamp.

    ``entries_df`` holds the parsed log entries and must include a row for each empty file.
    """
    write_order = when(isnotnull("alert_ts"), struct("log_id", "entry_no"))
    return entries_df.groupBy("station_id").agg(
        count_if(zeroifnull("entry_no") <= 1).alias("file_count"),
        count("entry_no").alias("total_alerts"),
        max_by("alert_ts", write_order).alias("last_alert"),
    )

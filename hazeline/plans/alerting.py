"""Raise and log health alerts. The alert log also serves as the cooldown state between runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from hazeline.functions.times import timestamp_literal
from hazeline.operators.alerts import (
    COOLDOWN,
    alert_totals,
    get_alert_candidates,
    get_new_alerts,
)
from hazeline.operators.polls import extract_readings, resolve_polls
from hazeline.plans.ingest import read_response_stream, read_stored_responses
from hazeline.plans.runs import Run, tracked_run
from hazeline.sources.tables import LandingZone
from hazeline.storage.scratch import stage
from hazeline.storage.warehouse import Warehouse
from hazeline.streaming.runner import StreamRunner


def raise_alerts(
    warehouse: Warehouse, candidates: DataFrame, order: Sequence[str]
) -> None:
    """Append the ``candidates`` that are not suppressed by a cooldown to the alert log.

    A single write updates both the log and the state, so an interrupted run cannot lose or
    duplicate an alert. The last column in ``order`` is the source's ID column; alerts from other
    sources do not suppress these candidates.
    """
    candidates = stage(candidates)
    (earliest_ts,) = candidates.agg(F.min("ts")).first()
    if earliest_ts is not None:
        same_source_alerts = warehouse.alerts.read().filter(isnotnull(order[-1]))
        alerts_in_cooldown = same_source_alerts.filter(
            col("ts") >= timestamp_literal(earliest_ts) - COOLDOWN
        )
        warehouse.alerts.append(get_new_alerts(candidates, order, alerts_in_cooldown))


def run_alert_monitor(warehouse: Warehouse, landing: LandingZone) -> Run:
    """Check polls with newly landed responses, log alerts and refresh each station's alert totals."""

    def process_batch(batch_df: DataFrame) -> None:
        new_responses = stage(batch_df.distinct())
        warehouse.poll_answers.append_new(new_responses, ["poll_id", "kind"])
        polls = resolve_polls(
            read_stored_responses(warehouse, new_responses), landing.read("stations")
        )
        raise_alerts(
            warehouse,
            get_alert_candidates(extract_readings(polls), "poll_id"),
            ["ts", "poll_id"],
        )

    with tracked_run(warehouse, "alert_monitor") as run:
        with run.step("alerts"):
            runner = StreamRunner(warehouse, landing)
            runner.run(run.job, read_response_stream(runner), process_batch)
        with run.step("totals"):
            warehouse.alert_totals.replace(alert_totals(warehouse.alerts.read()))
    return run

"""Ingest readings and poll responses into the feature store."""

from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, width_bucket

from hazeline.functions.times import hour_start
from hazeline.operators.hourly import (
    HOUR_KEY,
    to_feature_rows,
    current_hours,
    hourly_series,
)
from hazeline.operators.partitions import repartition_if_large
from hazeline.operators.polls import (
    accepted_readings,
    compute_poll_statuses,
    resolve_polls,
)
from hazeline.operators.quality import validate
from hazeline.operators.reshape import first_row_per_group
from hazeline.plans.runs import JobFailed, Run, tracked_run
from hazeline.session import run_concurrently, create_small_df, union_all
from hazeline.sources.polls import poll_answers
from hazeline.sources.tables import LandingZone
from hazeline.storage.scratch import stage
from hazeline.storage.warehouse import Warehouse
from hazeline.streaming.runner import StreamRunner

POLL_TABLES = ("air_polls", "weather_polls", "feed_polls")
MAX_ID_RANGES = 64


def upsert_readings(
    warehouse: Warehouse, readings: DataFrame, stations: DataFrame | None = None
) -> None:
    """Upsert readings by station and hour, keeping the latest arrival across all loads.

    Previously loaded readings are skipped so they can't overwrite a later poll or backfill.
    """
    feature_rows = to_feature_rows(hourly_series(readings), stations)
    warehouse.features.append_new(feature_rows, HOUR_KEY, rising="reading_id")


def validate_and_store_readings(warehouse: Warehouse, readings: DataFrame) -> None:
    """Store new valid readings and quarantine incomplete ones, listing their missing fields."""
    validated = validate(readings)
    tables = {
        "is_valid": warehouse.valid_readings,
        "not is_valid": warehouse.rejected_readings,
    }

    def append_matching(condition: str) -> None:
        tables[condition].append_new(validated.filter(condition), ["reading_id"])

    run_concurrently(warehouse.spark, append_matching, tables)


def read_landed_polls(landing: LandingZone) -> DataFrame:
    """Return every poll in the landing zone with the reading resolved from its responses."""
    return resolve_polls(
        poll_answers(*map(landing.read, POLL_TABLES)), landing.read("stations")
    )


def read_response_stream(runner: StreamRunner) -> DataFrame:
    """Return the parsed responses of all three providers as a single stream."""
    return poll_answers(*map(runner.source, POLL_TABLES))


def read_stored_responses(warehouse: Warehouse, polls: DataFrame) -> DataFrame:
    """Read all stored responses for ``polls``, using ID range filters for data skipping.

    IDs increase over time. A late response gets its own range instead of widening the others.
    """
    poll_id = col("poll_id")
    min_id, max_id = polls.agg(F.min(poll_id), F.max(poll_id)).first()
    buckets = polls.groupBy(
        width_bucket(poll_id, lit(min_id), lit(max_id), MAX_ID_RANGES)
    )
    ranges = buckets.agg(F.min(poll_id), F.max(poll_id)).collect()
    in_ranges = reduce(
        or_, (poll_id.between(low, high) for _, low, high in ranges), lit(False)
    )
    return warehouse.poll_answers.read(in_ranges).join(polls, "poll_id", "left_semi")


def build_hourly_features(polls: DataFrame) -> DataFrame:
    """Build one feature row per station and hour from the latest poll with a complete reading."""
    accepted = accepted_readings(polls).withColumn("hour_start", hour_start())
    return to_feature_rows(
        first_row_per_group(accepted, HOUR_KEY, desc("poll_id")), stations=None
    )


def log_polls(warehouse: Warehouse, polls: DataFrame, run_id: str) -> None:
    """Append each poll's status and the reason for it to the poll log."""
    warehouse.poll_runs.append(
        compute_poll_statuses(polls).withColumn("run_id", lit(run_id))
    )


def ingest_polls(runner: StreamRunner, run_id: str = "stream") -> Counter:
    """Ingest unprocessed response files and return poll counts by outcome.

    The store's final state is the same regardless of batch boundaries or restarts.
    """
    warehouse = runner.warehouse
    poll_counts = Counter()

    def process_batch(batch: DataFrame) -> None:
        stations = runner.landing.read("stations")
        # Stage the responses so they can be counted without being parsed again.
        incoming = stage(repartition_if_large(stage(batch), ["poll_id"]).distinct())
        is_initial_load = warehouse.poll_answers.is_new()
        warehouse.poll_answers.append_new(incoming, ["poll_id", "kind"])
        if is_initial_load:
            polls = stage(
                resolve_polls(repartition_if_large(incoming, ["poll_id"]), stations)
            )
            feature_rows = build_hourly_features(polls)
        else:
            polls, feature_rows = _reprocess_polls(warehouse, incoming, stations)
        tasks = (
            lambda: warehouse.features.append(feature_rows),
            lambda: log_polls(warehouse, polls, run_id),
            lambda: poll_counts.update(_collect_poll_counts(polls)),
        )
        run_concurrently(warehouse.spark, lambda task: task(), tasks)

    runner.run("hourly_ingest", read_response_stream(runner), process_batch)
    return poll_counts


def _reprocess_polls(
    warehouse: Warehouse, incoming: DataFrame, stations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the polls with ``incoming`` responses and a feature row for each affected hour.

    A late response can change its poll's reading, move it to another hour or invalidate it. Each
    affected hour is recomputed from all its polls and gets a tombstone if no valid poll remains.
    """
    responses = warehouse.poll_answers
    hour_key = list(HOUR_KEY)
    fetch_hour = {"hour_start": hour_start("fetched_at")}
    by_hour = (
        read_stored_responses(warehouse, incoming)
        .withColumns(fetch_hour)
        .groupBy(*hour_key)
    )
    affected_hours = stage(
        by_hour.agg(*(F.max(name).alias(name) for name in ("poll_id", "fetched_at")))
    )
    same_day_responses = responses.read(
        responses.partitions_of(affected_hours)
    ).withColumns(fetch_hour)
    candidate_ids = stage(
        same_day_responses.join(affected_hours, hour_key, "left_semi").select("poll_id")
    )
    polls = stage(
        resolve_polls(read_stored_responses(warehouse, candidate_ids), stations)
    )
    upserts = build_hourly_features(polls).join(affected_hours, hour_key, "left_semi")
    tombstones = affected_hours.join(upserts, hour_key, "left_anti")
    return polls.join(incoming, "poll_id", "left_semi"), union_all(
        [upserts, tombstones]
    )


def run_hourly_ingest(
    warehouse: Warehouse, landing: LandingZone, dry_run: bool = False
) -> Run:
    """Convert newly landed poll responses to feature rows and upsert them.

    Failed polls and rejected readings are logged. The job fails only if there were polls and none
    produced a complete reading. A dry run counts all landed polls and writes nothing.
    """
    with tracked_run(warehouse, "hourly_ingest", dry_run) as run:
        with run.step("fetch"):
            if dry_run:
                poll_counts = _collect_poll_counts(read_landed_polls(landing))
            else:
                poll_counts = ingest_polls(StreamRunner(warehouse, landing), run.run_id)
            run.note(**{"polls": 0, **poll_counts})
            if poll_counts["failed_polls"] == poll_counts["polls"] > 0:
                raise JobFailed("no poll gave a reading")
        with run.step("engineering"):
            if poll_counts["polls"] and not poll_counts["accepted_readings"]:
                raise JobFailed("every reading lacks a required value")
        if not dry_run:
            with run.step("storage"):
                run.note(total_records=count_stored_hours(warehouse))
    return run


def count_stored_hours(warehouse: Warehouse) -> int:
    """Count the feature store's rows, rescanning only days modified since their last count."""
    written_df = warehouse.features.written()
    count_cache = warehouse.day_counts
    # Metadata only: this needs just the partition directory names and file footers.
    load_counts = written_df.groupBy(col("on_date").alias("day"), "load_id").count()
    day_states = load_counts.groupBy("day").agg(
        F.max("load_id").alias("last_load"), F.sum("count").alias("written_rows")
    )
    days = day_states.join(count_cache.read(), day_states.columns, "left").collect()
    stale_days = [row for row in days if row.records is None]
    new_counts = Counter()
    if stale_days:
        hours = current_hours(
            written_df.filter(col("on_date").isin([row.day for row in stale_days]))
        )
        new_counts.update(dict(hours.groupBy("on_date").count().collect()))
        cache_rows = [
            row.asDict() | {"records": new_counts[row.day]} for row in stale_days
        ]
        count_cache.append(
            create_small_df(warehouse.spark, count_cache.schema, cache_rows).coalesce(1)
        )
    return new_counts.total() + sum(row.records or 0 for row in days)


def _collect_poll_counts(polls: DataFrame) -> dict[str, int]:
    counts = compute_poll_statuses(polls).agg(
        count("*").alias("polls"),
        count_if(col("fetch_step") == "FAILED").alias("failed_polls"),
        count_if(col("engineering_step") == "FAILED").alias("rejected_readings"),
        count_if("success").alias("accepted_readings"),
    )
    return counts.first().asDict()

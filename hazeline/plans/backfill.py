"""Loading landed hourly history into the feature store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from hazeline.operators.history import (
    build_history_records,
    get_latest_records,
    summarize_requests,
)
from hazeline.operators.hourly import HOUR_KEY, to_feature_rows
from hazeline.period import Period
from hazeline.plans.runs import JobFailed, Run, tracked_run
from hazeline.sources.history import (
    filter_air_hours,
    explode_air_entries,
    parse_weather_hours,
)
from hazeline.sources.tables import LandingZone
from hazeline.storage.scratch import stage
from hazeline.storage.warehouse import Warehouse

BACKFILL_DAYS = 90


def run_backfill(
    warehouse: Warehouse,
    landing: LandingZone,
    period: Period | None = None,
    keep_existing: bool = False,
    dry_run: bool = False,
) -> Run:
    """Rebuild the feature store from the landed history of ``period``, or from all of it.

    With ``keep_existing``, only the hours that the history has are replaced, each by a request only
    once. If it has none, the job fails and the store stays as it was. A dry run only counts.
    """
    with tracked_run(warehouse, "backfill", dry_run) as run:
        with run.step("fetch"):
            places = explode_air_entries(_read_requests(landing, "air_history", period))
            if period:
                places = places.withColumn(
                    "readable", col("readable") & period.contains()
                )
            places = stage(places)
            tally = _collect_request_counts(summarize_requests(places))
            run.note(**tally)
            if not tally["records"]:
                raise JobFailed("the landed history holds no record")
        if not dry_run:
            with run.step("storage"):
                weather = parse_weather_hours(
                    _read_requests(landing, "weather_history", period)
                )
                records = get_latest_records(
                    build_history_records(filter_air_hours(places), weather)
                )
                _write_features(
                    warehouse,
                    to_feature_rows(records, landing.read("stations")),
                    keep_existing,
                )
                run.note(**_collect_store_stats(warehouse.features.read()))
    return run


def with_merge_outcome(after: DataFrame, before: DataFrame) -> DataFrame:
    """Mark the rows of a store that had no history yet as 'kept', 'updated' or 'inserted' by it."""
    outcome = (
        when(isnull("request_id"), "kept")
        .when(col("existed"), "updated")
        .otherwise("inserted")
    )
    # The keys of a store look small enough to broadcast long after they have ceased to be.
    existing = before.select(*HOUR_KEY, lit(True).alias("existed")).hint("merge")
    return after.join(existing, list(HOUR_KEY), "left").withColumn("outcome", outcome)


def _read_requests(
    landing: LandingZone, table: str, period: Period | None
) -> DataFrame:
    requests = landing.read(table)
    if period is None:
        return requests
    return requests.filter(
        (col("end_date") >= period.start.date())
        & (col("start_date") <= period.end.date())
    )


def _write_features(warehouse: Warehouse, rows: DataFrame, keep_existing: bool) -> None:
    if keep_existing:
        warehouse.features.append_new(rows, [*HOUR_KEY, "request_id"])
    else:
        warehouse.features.replace(rows)


def _collect_request_counts(summary: DataFrame) -> dict[str, int | None]:
    counts = (
        "requests",
        "failed_requests",
        "records",
        "skipped_hours",
        "unique_records",
    )
    return summary.agg(*(F.sum(name).alias(name) for name in counts)).first().asDict()


def _collect_store_stats(store: DataFrame) -> dict[str, object]:
    extent = store.agg(
        count("request_id").alias("stored_from_history"),
        count("*").alias("total_records"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    return extent.first().asDict()

"""Command-line interface: ``python -m hazeline JOB --landing DIR --warehouse DIR [options]``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from hazeline.ml.forecast import HORIZON_DAYS
from hazeline.ml.matrix import (
    TRAINING_DAYS,
    split_at_random,
    split_by_time,
    build_training_matrix,
)
from hazeline.ml.models import load_models
from hazeline.period import Period, utc_now
from hazeline.plans import (
    alerting,
    backfill,
    dashboard,
    exploration,
    forecasting,
    ingest,
    model_reports,
    registry,
    serving,
    station_models,
    training,
)
from hazeline.plans.runs import JobFailed, log, tracked_run
from hazeline.queries.catalogue import QUERIES
from hazeline.session import session_builder
from hazeline.sources.tables import LandingZone
from hazeline.storage.warehouse import Warehouse
from hazeline.streaming import polls, readings
from hazeline.streaming.runner import StreamRunner

Job = Callable[[Warehouse, LandingZone, Namespace], None]

_STREAMING_JOBS = {
    "ingest": ingest.ingest_polls,
    "air-weather": polls.pair_air_with_weather,
    "hourly-latest": readings.keep_hourly_latest,
    "distinct-readings": readings.pass_distinct_readings,
    "alerts": readings.alert_on_readings,
}


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry in KEY=VALUE format."""
    key, value = text.split("=", 1)
    return key, value


_COMMON_OPTIONS = {
    "--landing": {"required": True, "help": "the folder of input tables"},
    "--format": {
        "default": "parquet",
        "choices": ["parquet", "json"],
        "help": "of input tables",
    },
    "--warehouse": {"required": True, "help": "the folder of stored results"},
    "--conf": {
        "type": setting,
        "action": "append",
        "help": "a Spark setting, as KEY=VALUE",
    },
}
_OPTIONS = _COMMON_OPTIONS | {
    "--as-of": {"type": utc_time, "help": "the time to take for now (default: now)"},
    "--days": {
        "type": positive,
        "help": "how many days to look back (default: %(default)s)",
    },
    "--horizon": {
        "type": positive,
        "default": HORIZON_DAYS,
        "help": "how many days to forecast",
    },
    "--dry-run": {"action": "store_true", "help": "count, but store nothing"},
    "--keep-existing": {
        "action": "store_true",
        "help": "merge into the store, don't replace it",
    },
    "--served": {
        "action": "store_true",
        "help": "take models and forecasts from the landing folder, not from the warehouse",
    },
    "--by-time": {
        "action": "store_true",
        "help": "test on the latest hours, not on random ones",
    },
    "--model": {
        "help": f"the name of one model, or '{registry.BEST}' (default: %(default)s)"
    },
    "name": {"choices": list(_STREAMING_JOBS)},
    "query": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "--files-per-batch": {
        "type": positive,
        "help": "the most files that a batch takes per table",
    },
}
_JOBS: dict[str, tuple[Job, Sequence[str], dict]] = {}


def _register_job(
    name: str, *options: str, **defaults: int | str
) -> Callable[[Job], Job]:
    def decorator(job: Job) -> Job:
        _JOBS[name] = (job, options, defaults)
        return job

    return decorator


@_register_job("load")
def _run_load(warehouse: Warehouse, landing: LandingZone, args: Namespace) -> None:
    """Upsert readings from the landing zone into the feature store."""
    ingest.upsert_readings(
        warehouse, landing.read("readings"), landing.read("stations")
    )


@_register_job("screen")
def _run_validation(
    warehouse: Warehouse, landing: LandingZone, args: Namespace
) -> None:
    """Store complete readings and quarantine incomplete ones."""
    ingest.validate_and_store_readings(warehouse, landing.read("readings"))


@_register_job("ingest", "--dry-run")
def _run_ingest(warehouse: Warehouse, landing: LandingZone, args: Namespace) -> None:
    """Upsert new poll responses into the feature store."""
    ingest.run_hourly_ingest(warehouse, landing, args.dry_run)


@_register_job(
    "backfill",
    "--as-of",
    "--days",
    "--keep-existing",
    "--dry-run",
    days=backfill.BACKFILL_DAYS,
)
def _run_backfill(warehouse: Warehouse, landing: LandingZone, args: Namespace) -> None:
    """Rebuild the feature store from historical data in the landing zone."""
    period = Period.ending(args.as_of, args.days)
    backfill.run_backfill(warehouse, landing, period, args.keep_existing, args.dry_run)


@_register_job("stream", "name", "--every", "--files-per-batch")
def _run_stream(warehouse: Warehouse, landing: LandingZone, args: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    _STREAMING_JOBS[args.name](
        StreamRunner(warehouse, landing, args.files_per_batch, args.every)
    )


@_register_job("alerts")
def _run_alerts(warehouse: Warehouse, landing: LandingZone, args: Namespace) -> None:
    """Raise health alerts for new poll responses."""
    alerting.run_alert_monitor(warehouse, landing)


@_register_job("train", "--as-of", "--days", "--by-time", days=TRAINING_DAYS)
def _run_training(warehouse: Warehouse, landing: LandingZone, args: Namespace) -> None:
    """Train and register the daily models."""
    splitter = split_by_time if args.by_time else split_at_random
    read_hourly = warehouse.stored_hours
    training.run_training(
        warehouse, read_hourly, args.as_of, args.days, splitter=splitter
    )


@_register_job("forecast", "--as-of", "--horizon", "--model", "--served")
def _run_forecast(warehouse: Warehouse, landing: LandingZone, args: Namespace) -> None:
    """Generate forecasts for every station using all models or the selected one."""
    models_df = _select_models(warehouse, landing, args)
    forecasting.run_forecast(
        warehouse, warehouse.stored_hours, models_df, args.as_of, args.horizon
    )


@_register_job("daily", "--as-of", "--days", "--horizon", days=TRAINING_DAYS)
def _run_daily(warehouse: Warehouse, landing: LandingZone, args: Namespace) -> None:
    """Train, then forecast. Pass the same --as-of to resume an interrupted run."""
    forecasting.run_daily(
        warehouse, warehouse.stored_hours, args.as_of, args.days, args.horizon
    )


@_register_job(
    "dashboard", "--as-of", "--model", "--served", model=dashboard.DEFAULT_MODEL
)
def _run_dashboard(warehouse: Warehouse, landing: LandingZone, args: Namespace) -> None:
    """Refresh the dashboard tables."""
    predictions_df = (
        landing.read("predictions") if args.served else warehouse.predictions.read()
    )
    model_name = args.model
    if model_name == registry.BEST:
        model_name = (
            _select_models(warehouse, landing, args).select("model_name").first()[0]
        )
    dashboard.run_dashboard_refresh(
        warehouse, warehouse.stored_hours, predictions_df, args.as_of, model_name
    )


@_register_job("serve", "--as-of", "--model", "--served", model=registry.BEST)
def _run_serving(warehouse: Warehouse, landing: LandingZone, args: Namespace) -> None:
    """Ingest readings, history and polls, then forecast and refresh the dashboard."""
    models_df = _read_model_table(warehouse, landing, args)
    serving.run_serving(warehouse, landing, models_df, args.as_of, args.model)


@_register_job("replay", "--as-of", "--model", "--served")
def _run_replay(warehouse: Warehouse, landing: LandingZone, args: Namespace) -> None:
    """Backtest nightly forecasts on point-in-time data and report the errors."""
    models_df = _select_models(warehouse, landing, args)
    readings_df = landing.read("readings")
    errors_df = forecasting.run_forecast_backtest(
        warehouse, readings_df, models_df, args.as_of
    )
    _export_report(warehouse, "forecast_errors", lambda: errors_df)


@_register_job("models")
def _list_models(warehouse: Warehouse, landing: LandingZone, args: Namespace) -> None:
    """Report every trained model version with its error metrics and serving status."""
    _export_report(
        warehouse, "models", lambda: registry.build_version_overview(warehouse)
    )


@_register_job("explore", "--as-of", "--days", days=exploration.REPORT_DAYS)
def _run_exploration(
    warehouse: Warehouse, landing: LandingZone, args: Namespace
) -> None:
    """Write the exploratory data analysis report."""
    exploration.run_exploration(
        warehouse, warehouse.stored_hours, args.as_of, args.days
    )


@_register_job(
    "explain", "--as-of", "--days", "--model", "--served", days=TRAINING_DAYS
)
def _run_explanation(
    warehouse: Warehouse, landing: LandingZone, args: Namespace
) -> None:
    """Write a Shapley value report for each model."""
    models = load_models(_select_models(warehouse, landing, args))
    model_reports.run_explanations(
        warehouse, _load_training_matrix(warehouse, args), models, args.as_of
    )


@_register_job("review", "--as-of", "--days", "--model", "--served", days=TRAINING_DAYS)
def _run_model_review(
    warehouse: Warehouse, landing: LandingZone, args: Namespace
) -> None:
    """Compare the models on the latest stored data."""
    models = load_models(_select_models(warehouse, landing, args))
    model_reports.run_model_review(
        warehouse, _load_training_matrix(warehouse, args), models
    )


@_register_job("study", "--as-of", "--days", days=TRAINING_DAYS)
def _run_model_study(
    warehouse: Warehouse, landing: LandingZone, args: Namespace
) -> None:
    """Train and compare the more expensive candidate models."""
    model_reports.run_model_study(warehouse, _load_training_matrix(warehouse, args))


@_register_job("backtest", "--as-of", "--days", days=TRAINING_DAYS)
def _run_backtest(warehouse: Warehouse, landing: LandingZone, args: Namespace) -> None:
    """Fit and evaluate a ridge model for each station."""
    station_models.backtest_stations(warehouse, _load_training_matrix(warehouse, args))


@_register_job("register")
def _run_model_registration(
    warehouse: Warehouse, landing: LandingZone, args: Namespace
) -> None:
    """Import archived station model versions into the registry and run history."""
    versions_df = landing.read("model_archive")
    station_models.register_versions(warehouse, versions_df)
    station_models.record_runs(warehouse, versions_df)


@_register_job("query", "query", "--as-of")
def _run_query(warehouse: Warehouse, landing: LandingZone, args: Namespace) -> None:
    """Run a predefined query on landing-zone Parquet tables and export the result as a report."""
    query = QUERIES[args.query]
    query_kwargs = (
        {"as_of": args.as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    if landing.file_format != "parquet":
        raise JobFailed("the ready-made queries read only Parquet")
    _export_report(
        warehouse,
        args.query,
        lambda: query(landing.spark, landing.folder, **query_kwargs),
    )


def _export_report(
    warehouse: Warehouse, job_name: str, build_df: Callable[[], DataFrame]
) -> None:
    with tracked_run(warehouse, job_name) as run, run.step("report"):
        report = warehouse.report(run.job, run.run_id)
        run.note(folder=report.folder, rows=report.table("result", build_df()).count())


def _read_model_table(
    warehouse: Warehouse, landing: LandingZone, args: Namespace
) -> DataFrame:
    return landing.read("served_models") if args.served else warehouse.models.read()


def _select_models(
    warehouse: Warehouse, landing: LandingZone, args: Namespace
) -> DataFrame:
    return registry.select_entries(
        _read_model_table(warehouse, landing, args), args.model
    )


def _load_training_matrix(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return build_training_matrix(
        warehouse.stored_hours(Period.ending(args.as_of, args.days))
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("hazeline", description="Run one air-quality job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options, defaults) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in (*_COMMON_OPTIONS, *options):
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job, as_of=utc_now(), **defaults)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = session_builder().config(map=dict(args.conf or ())).getOrCreate()
    try:
        args.job(
            Warehouse(spark, args.warehouse),
            LandingZone(spark, args.landing, args.format),
            args,
        )
    except JobFailed as exc:
        log.error("%s", exc)
        return 1
    return 0

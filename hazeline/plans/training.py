"""Train, evaluate and register the network-wide models."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    when,
)

from hazeline.columns import FEATURES, METRICS, WEATHER
from hazeline.functions.times import timestamp_literal, format_version_timestamp
from hazeline.ml.binned import with_bins
from hazeline.ml.examples import Examples
from hazeline.ml.learners import (
    DAILY_LEARNERS,
    Learner,
    draws_by_position,
    learns_from_bins,
)
from hazeline.ml.matrix import (
    FEW_SAMPLE_ROWS,
    ROW_KEY,
    TRAINING_DAYS,
    feature_validity,
    impute_matrix,
    split_at_random,
    split_by_time,
    training_checks,
    filter_training_rows,
    build_raw_matrix,
)
from hazeline.ml.models import Model, Regressor, load_models
from hazeline.ml.scaling import NoTrainingRowsError, Scaler, compute_moments
from hazeline.ml.scoring import compute_error_metrics, score
from hazeline.ml.shapley import feature_rank
from hazeline.operators.hourly import MIN_TRAINING_ROWS, HourSource
from hazeline.period import Period, utc_now
from hazeline.plans.runs import JobFailed, Run, tracked_run
from hazeline.session import run_concurrently, create_small_df
from hazeline.storage.scratch import stage
from hazeline.storage.warehouse import Warehouse

# Adds the ``side`` column (train or test) to a feature matrix.
Splitter = Callable[[DataFrame], DataFrame]


def fit_models(
    split_df: DataFrame, learners: Sequence[Learner], features: Sequence[str] = FEATURES
) -> list[Regressor]:
    """Fit all ``learners`` concurrently on the same training set; return [] if it is empty."""
    try:
        examples = Examples.of(split_df, features)
    except NoTrainingRowsError:
        return []
    if any(draws_by_position(learner, examples) for learner in learners):
        examples = examples.shuffled()
    if any(learns_from_bins(learner, examples) for learner in learners):
        examples = with_bins(examples)
    return run_concurrently(
        split_df.sparkSession, lambda learner: learner.fit(examples), learners
    )


def run_training(
    warehouse: Warehouse,
    hour_source: HourSource,
    as_of: datetime,
    days: int = TRAINING_DAYS,
    learners: Sequence[Learner] = DAILY_LEARNERS,
    resume: bool = False,
    splitter: Splitter = split_at_random,
) -> Run:
    """Train on the last ``days`` days, flag the best model, then archive and register all models.

    A random split tests on hours adjacent to the training hours; ``split_by_time`` is stricter.
    With ``resume``, training is skipped if an earlier run already archived versions for ``as_of``.
    """
    with tracked_run(warehouse, "training") as run:
        if not resume or _get_best_versions(warehouse, as_of).isEmpty():
            with run.step("data_check"):
                recent_hours = stage(
                    hour_source(Period.ending(as_of, days)).select(
                        *ROW_KEY, "aqi", *WEATHER
                    )
                )
                run.note(training_records=(hour_count := recent_hours.count()))
                # Count the full history only if the training period has too few rows.
                if hour_count < MIN_TRAINING_ROWS:
                    hour_count = hour_source(None).count()
                if hour_count < MIN_TRAINING_ROWS:
                    raise JobFailed(
                        f"{hour_count} hours are stored, {MIN_TRAINING_ROWS} are needed"
                    )
            with run.step("data_fetch"):
                raw_matrix = stage(build_raw_matrix(recent_hours))
                selected_features = (
                    feature_validity(raw_matrix).filter("selected").collect()
                )
                features = sorted(
                    (row.feature for row in selected_features), key=FEATURES.index
                )
                split_df = splitter(impute_matrix(raw_matrix))
            if (sample_count := selected_features[0].row_count) < FEW_SAMPLE_ROWS:
                run.warn("sample_check", f"only {sample_count} rows to learn from")
            with run.step("training"):
                models = fit_models(split_df, learners, features)
                if not models:
                    raise JobFailed(f"the last {days} days give no training rows")
                metrics = _collect_model_metrics(score(split_df, models))
                _archive_models(
                    warehouse, _flag_best_model(models, metrics), metrics, as_of
                )
        with run.step("registration"):
            versions = _register_latest_run(warehouse, as_of)
        with run.step("verification", warn_on=Exception):
            _verify_registered_models(warehouse, versions, run)
    return run


def record_training_checks(
    warehouse: Warehouse, hours: DataFrame, stations: DataFrame, as_of: datetime
) -> DataFrame:
    """Run the pre-training checks for each station, then append and return the results."""
    with tracked_run(warehouse, "training_checks") as run, run.step("checks"):
        checks = training_checks(hours, stations, Period.ending(as_of, TRAINING_DAYS))
        warehouse.training_checks.append(checks.withColumn("run_id", lit(run.run_id)))
    return (
        warehouse.training_checks.read()
        .filter(col("run_id") == run.run_id)
        .drop("run_id")
    )


def train_candidate(
    warehouse: Warehouse, matrix: DataFrame, learner: Learner
) -> DataFrame:
    """Train one model without registering it, and return its prediction for every row.

    Train and test metrics are saved in the run record. The model is archived if it is servable.
    """
    with tracked_run(warehouse, f"train_{learner.name}") as run, run.step("training"):
        split_df = split_at_random(matrix)
        models = fit_models(split_df, [learner])
        scored_df = stage(
            score(split_df, models).select(
                *ROW_KEY, "aqi", "side", "prediction", "model_name"
            )
        )
        metrics = _collect_model_metrics(scored_df)
        run.note(**metrics.get(learner.name, {}))
        if servable_models := [model for model in models if isinstance(model, Model)]:
            _archive_models(warehouse, servable_models, metrics)
    return scored_df.drop("model_name")


def summarize_registry(warehouse: Warehouse) -> DataFrame:
    """Return the registered models' row counts and metrics, omitting their parameters."""
    return warehouse.models.read().select(
        "model_name",
        (col("train_rows") + col("test_rows")).alias("matrix_rows"),
        *("train_rows", "test_rows"),
        array_size("feature_names").alias("feature_count"),
        *(f"metrics.{name}" for name in METRICS),
        "is_best",
    )


def compute_built_in_importance(
    matrix: DataFrame, learners: Sequence[Learner] = DAILY_LEARNERS
) -> DataFrame:
    """Train ``learners`` and rank features by split gain or coefficient magnitude."""
    rows = [
        {"model_name": model.name, "feature": feature, "importance": importance}
        for model in fit_models(split_at_random(matrix), learners)
        for feature, importance in zip(model.scaler.feature_names, model.importances)
    ]
    schema = "model_name string, feature string, importance double"
    importances = create_small_df(matrix.sparkSession, schema, rows)
    return importances.select("*", feature_rank(col("importance")))


def standardize(warehouse: Warehouse, matrix: DataFrame) -> DataFrame:
    """Split by time, fit and save a scaler on the training set, and apply it to both sets."""
    split_df = split_by_time(matrix).select(*ROW_KEY, "aqi", "side", *FEATURES)
    try:
        scaler = Scaler.of(compute_moments(filter_training_rows(split_df), FEATURES))
    except NoTrainingRowsError:
        return split_df.withColumns(dict.fromkeys(FEATURES, lit(None).cast("double")))
    scalers_table = warehouse.scalers
    scaler_row = asdict(scaler) | {"fitted_at": utc_now()}
    scalers_table.append(
        create_small_df(warehouse.spark, scalers_table.schema, [scaler_row])
    )
    return split_df.withColumns(scaler.columns())


def _collect_model_metrics(scored_df: DataFrame) -> dict[str, dict]:
    """Return train and test row counts and error metrics, keyed by model name."""
    metrics: dict[str, dict] = {}
    for row in (
        compute_error_metrics(scored_df, "side")
        .withColumnRenamed("row_count", "rows")
        .collect()
    ):
        model_metrics = metrics.setdefault(
            row.model_name, {"train_rows": 0, "test_rows": 0}
        )
        model_metrics |= {
            f"{row.side}_{name}": row[name] for name in ("rows", "rmse", "mae", "r2")
        }
    return metrics


def _flag_best_model(
    models: Sequence[Model], metrics: Mapping[str, dict]
) -> list[Model]:
    evaluated = [
        model for model in models if metrics[model.name].get("test_r2") is not None
    ]
    best = max(
        evaluated, key=lambda model: metrics[model.name]["test_r2"], default=models[0]
    )
    return [replace(model, is_best=model is best) for model in models]


def _archive_models(
    warehouse: Warehouse,
    models: Sequence[Model],
    metrics: Mapping[str, dict],
    as_of: datetime | None = None,
) -> None:
    trained_at = utc_now()
    rows = [
        {
            **model.to_row(),
            **metrics[model.name],
            "metrics": metrics[model.name] | {"model_display_name": model.display_name},
            "trained_at": trained_at,
            "as_of": as_of,
            "save_no": save_no,
        }
        for save_no, model in enumerate(models)
    ]
    archive = warehouse.model_versions
    versions = create_small_df(warehouse.spark, archive.schema, rows)
    archive.append(
        versions.withColumn("model_version", format_version_timestamp("trained_at"))
    )


def _get_best_versions(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the best version of each completed training run for ``as_of``.

    Candidate models are never flagged as best.
    """
    return warehouse.model_versions.read().filter(
        col("is_best") & (col("as_of") == timestamp_literal(as_of))
    )


def _register_latest_run(warehouse: Warehouse, as_of: datetime) -> list[Row]:
    """Add the latest run for ``as_of`` to the run history, and register and return its versions."""
    latest_trained_at = (
        _get_best_versions(warehouse, as_of).select(F.max("trained_at")).scalar()
    )
    latest_versions = warehouse.model_versions.read().filter(
        col("trained_at") == latest_trained_at
    )
    run_record = latest_versions.groupBy("trained_at").agg(
        map_from_entries(collect_list(struct("model_name", "metrics"))).alias("models"),
        F.max(when(col("is_best"), col("model_name"))).alias("best_model"),
    )
    warehouse.training_runs.append(run_record)
    warehouse.models.append_new(latest_versions, ["model_name", "trained_at"])
    return latest_versions.select("model_name", "trained_at").collect()


def _verify_registered_models(
    warehouse: Warehouse, versions: Sequence[Row], run: Run
) -> None:
    registry = warehouse.models.read()
    if not set(versions) <= set(registry.select("model_name", "trained_at").collect()):
        raise RuntimeError("the registry doesn't hold the versions just saved")
    models = load_models(registry)
    run.note(
        models=len(models),
        best_model=next(model.name for model in models if model.is_best),
    )

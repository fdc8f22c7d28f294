"""Model training and evaluation. Each ``train_*`` query returns a prediction per matrix row."""

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from hazeline.ml.matrix import ROW_KEY
from hazeline.ml.scoring import score
from hazeline.operators import series
from hazeline.plans.registry import build_version_overview
from hazeline.plans.runs import JobFailed
from hazeline.plans.station_models import backtest_stations
from hazeline.plans.training import (
    record_training_checks,
    summarize_registry,
    run_training,
    train_candidate,
)
from hazeline.queries import inputs
from hazeline.queries.inputs import AS_OF


def daily_training(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train and register the three daily models; return metrics, or no rows on insufficient data."""
    warehouse = inputs.scratch_warehouse(spark)
    with suppress(JobFailed):
        run_training(warehouse, inputs.hour_source(spark, folder), as_of)
    return summarize_registry(warehouse)


def trained_model_registry(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train on two consecutive days, then list all versions with history, options and best model."""
    warehouse = inputs.scratch_warehouse(spark)
    for run_time in (as_of - timedelta(days=1), as_of):
        with suppress(JobFailed):
            run_training(warehouse, inputs.hour_source(spark, folder), run_time)
    return build_version_overview(warehouse)


def training_check_status(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each station's pre-training check results: pass, fail or low row count warning."""
    known_stations_df = inputs.table(spark, folder, "stations").select("station_id")
    stations_df = known_stations_df.union(
        inputs.readings(spark, folder).select("station_id")
    )
    hourly_df = inputs.hours(spark, folder)
    return record_training_checks(
        inputs.scratch_warehouse(spark), hourly_df, stations_df, as_of
    )


def station_ridge_backtest(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit a ridge model per station and return its error metrics on the latest held-out hours."""
    return backtest_stations(
        inputs.scratch_warehouse(spark), inputs.matrix(spark, folder, as_of)
    )


def score_served_models(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score every training matrix row with each served model."""
    scored_df = score(
        inputs.matrix(spark, folder, as_of), inputs.served_models(spark, folder)
    )
    return scored_df.select(*ROW_KEY, "model_name", "aqi", "prediction")


def persistence_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-station errors of the persistence baseline (the previous stored hour's AQI)."""
    return series.compute_persistence_metrics(inputs.hours(spark, folder))

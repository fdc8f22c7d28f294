"""Queries for the per-station model registry and archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.operators import registry
from hazeline.plans.dashboard import DEFAULT_MODEL
from hazeline.plans.station_models import record_runs, register_versions
from hazeline.queries import inputs


def _read_model_archive(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.table(spark, folder, "model_archive")


def registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all archived versions into the registry and return the latest per station and model."""
    warehouse = inputs.scratch_warehouse(spark)
    register_versions(warehouse, _read_model_archive(spark, folder))
    return warehouse.station_registry.read().drop("first_version_id")


def training_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return a record per training run, with each model's metrics and the best model."""
    warehouse = inputs.scratch_warehouse(spark)
    record_runs(warehouse, _read_model_archive(spark, folder))
    return warehouse.station_runs.read()


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's model flagged as best, falling back to the highest test R-squared."""
    return registry.select_best_models(
        registry.build_registry_entries(_read_model_archive(spark, folder))
    )


def model_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's labelled model options, with the best model first."""
    return registry.build_model_options(
        registry.build_registry_entries(_read_model_archive(spark, folder))
    )


def recent_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's ten most recently archived model versions."""
    return registry.get_recent_versions(_read_model_archive(spark, folder))


def model_versions(
    spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Return each station's ten most recently archived versions of ``model_name``."""
    versions_df = _read_model_archive(spark, folder).filter(
        col("model_name") == model_name
    )
    return registry.get_recent_versions(versions_df)


def recent_training_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's ten latest training runs, with the best model's test metrics."""
    return registry.get_recent_runs(
        registry.build_run_history(_read_model_archive(spark, folder))
    )

"""Model registry lookups: versions, run history, model options and the best model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    isnotnull,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from hazeline.functions.values import nan_to_null
from hazeline.operators.registry import build_model_options
from hazeline.plans.runs import JobFailed
from hazeline.storage.warehouse import Warehouse

BEST = "best"


def select_best_entry(model_table: DataFrame) -> DataFrame:
    """Return the entry with the highest test R-squared, preferring models flagged ``is_best``."""
    score = zeroifnull(nan_to_null("metrics.test_r2"))
    return model_table.orderBy(desc("is_best"), score.desc(), "model_name").limit(1)


def select_entries(model_table: DataFrame, model_choice: str | None) -> DataFrame:
    """Return all entries for None, the best one for ``BEST``, or the one with the given name.

    Raises ``JobFailed`` if a model is requested and no entry matches.
    """
    if model_choice is None:
        return model_table
    name_matches = model_table.filter(col("model_name") == model_choice)
    selected = select_best_entry(model_table) if model_choice == BEST else name_matches
    if selected.isEmpty():
        raise JobFailed(f"no model in service is called {model_choice!r}")
    return selected


def list_model_options(warehouse: Warehouse) -> DataFrame:
    """Return the registered models as labelled options, best first, then by first save time."""
    by_model = warehouse.model_versions.read().groupBy("model_name")
    first_versions = by_model.agg(
        F.min(struct("trained_at", "save_no")).alias("first_version_id")
    )
    entries = warehouse.models.read().withColumn(
        "test_r2", nan_to_null("metrics.test_r2")
    )
    return build_model_options(entries.join(first_versions, "model_name"), owner=[])


def build_version_overview(warehouse: Warehouse) -> DataFrame:
    """Return each archived version with its metrics, its run's best model and registry status."""
    registry = warehouse.models.read()
    version_key = ["model_name", "trained_at"]
    options = list_model_options(warehouse).select(
        "model_name", "option_no", "option_label"
    )
    run_history = warehouse.training_runs.read().select("trained_at", "best_model")
    best_version = select_best_entry(registry).select(
        *version_key, lit(True).alias("loaded")
    )
    newest_first = Window.partitionBy("model_name").orderBy(desc("trained_at"))
    return (
        warehouse.model_versions.read()
        .join(run_history, "trained_at", "left")
        .join(
            registry.select(*version_key).join(options, "model_name"),
            version_key,
            "left",
        )
        .join(best_version, version_key, "left")
        .select(
            *("as_of", "model_name"),
            (col("train_rows") + col("test_rows")).alias("matrix_rows"),
            array_size("feature_names").alias("feature_count"),
            *("metrics.test_rmse", "metrics.test_mae", "metrics.test_r2", "is_best"),
            col("best_model").alias("run_best_model"),
            row_number().over(newest_first).alias("version_rank"),
            isnotnull("option_no").alias("in_registry"),
            *("option_no", "option_label"),
            isnotnull("loaded").alias("loaded_as_best"),
        )
    )

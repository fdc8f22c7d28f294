"""Views over the model archive: registry entries, best models, run history and menu options.

The archive has one row per saved model version; ``version_id`` increases with save order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bround,
    col,
    collect_list,
    count,
    desc,
    format_string,
    get,
    initcap,
    max_by,
    row_number,
    sort_array,
    struct,
    translate,
    when,
    zeroifnull,
)

from hazeline.columns import METRICS
from hazeline.functions.times import format_version_timestamp
from hazeline.functions.values import nan_to_null
from hazeline.operators.reshape import first_row_per_group, top_n_per_group

MODEL_KEY = ["station_id", "model_name"]
RUN_KEY = ["station_id", "run_id"]
TEST_METRICS = ("test_r2", "test_mae", "test_rmse")


def build_registry_entries(archive: DataFrame) -> DataFrame:
    """Return the latest version per station and model, with the version count and first version ID."""
    version_columns = ("archived_at", "is_best", "feature_names", "metrics")
    return (
        archive.groupBy(*MODEL_KEY)
        .agg(
            *(max_by(name, "version_id").alias(name) for name in version_columns),
            F.max("version_id").alias("version_id"),
            F.min("version_id").alias("first_version_id"),
            count("*").alias("version_count"),
        )
        .select(
            *MODEL_KEY,
            "version_id",
            col("archived_at").alias("trained_at"),
            format_version_timestamp("archived_at").alias("model_version"),
            "is_best",
            "feature_names",
            *map(_extract_metric, METRICS),
            "version_count",
            "first_version_id",
        )
    )


def select_best_models(entries: DataFrame) -> DataFrame:
    """Select each station's entry flagged ``is_best``, falling back to the highest ``test_r2``."""
    scored = entries.fillna({"test_r2": 0.0})
    best_models = first_row_per_group(
        scored, ["station_id"], desc("is_best"), desc("test_r2"), "model_name"
    )
    chosen_by = when(col("is_best"), "flag").otherwise("score")
    return best_models.select(
        *MODEL_KEY, "version_id", "test_r2", chosen_by.alias("chosen_by")
    )


def models_in_service(registered: DataFrame) -> DataFrame:
    """Return the latest registered version of each network-wide model.

    Only models from the most recent training run keep their ``is_best`` flag.
    """
    latest_trained_at = registered.select(F.max("trained_at")).scalar()
    latest_versions = first_row_per_group(
        registered, ["model_name"], desc("trained_at")
    )
    return latest_versions.withColumn(
        "is_best", col("is_best") & (col("trained_at") == latest_trained_at)
    )


def build_model_options(
    entries: DataFrame, owner: Sequence[str] = ("station_id",)
) -> DataFrame:
    """Build labelled menu options per ``owner`` key: the best model first, then by first version ID."""
    owner_window = Window.partitionBy(*owner)
    first_version_id = col("first_version_id")
    best_first_version_id = F.max(when(col("is_best"), first_version_id)).over(
        owner_window
    )
    option_window = owner_window.orderBy(desc("leads"), first_version_id)
    display_name = initcap(translate("model_name", "_", " "))
    best_prefix = when(col("is_best"), "BEST - ").otherwise("")
    score = bround(zeroifnull("test_r2"), 4)
    return entries.withColumn(
        "leads", first_version_id.eqNullSafe(best_first_version_id)
    ).select(
        *owner,
        "model_name",
        row_number().over(option_window).alias("option_no"),
        display_name.alias("display_name"),
        format_string("%s (%sR2=%.4f)", display_name, best_prefix, score).alias(
            "option_label"
        ),
        "is_best",
    )


def get_recent_versions(archive: DataFrame, limit: int = 10) -> DataFrame:
    """Return each station's most recently archived versions across all models."""
    latest_first = [desc("archived_at"), desc("version_id")]
    return top_n_per_group(archive, ["station_id"], latest_first, limit).select(
        *(
            "station_id",
            "rank_no",
            "version_id",
            "model_name",
            "archived_at",
            "is_best",
        ),
        array_size("feature_names").alias("feature_count"),
        *map(_extract_metric, TEST_METRICS),
    )


def build_run_history(archive: DataFrame) -> DataFrame:
    """Return one row per training run, with the metrics of each model's latest version in that run."""
    latest_versions = archive.groupBy(*RUN_KEY, "model_name").agg(
        *(max_by(name, "version_id").alias(name) for name in ("is_best", "metrics")),
        F.max("version_id").alias("version_id"),
        F.min("archived_at").alias("archived_at"),
    )
    model_struct = struct("model_name", *map(_extract_metric, METRICS))
    return latest_versions.groupBy(*RUN_KEY).agg(
        F.min("archived_at").alias("run_ts"),
        count("*").cast("int").alias("model_count"),
        sort_array(collect_list(model_struct)).alias("models"),
        max_by("model_name", when(col("is_best"), col("version_id"))).alias(
            "best_model"
        ),
    )


def get_recent_runs(run_history: DataFrame, limit: int = 10) -> DataFrame:
    """Return each station's latest runs from ``build_run_history``, with the best model's test metrics."""
    best_model = get(
        F.filter("models", lambda model: model.model_name == col("best_model")), 0
    )
    return top_n_per_group(
        run_history, ["station_id"], [desc("run_ts"), desc("run_id")], limit
    ).select(
        *("station_id", "rank_no", "run_id", "run_ts", "model_count", "best_model"),
        *(best_model[name].alias(name) for name in TEST_METRICS),
    )


def _extract_metric(name: str) -> Column:
    return nan_to_null(f"metrics.{name}").alias(name)

"""Archive, register and backtest per-station models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazeline.ml.ridge import station_backtests
from hazeline.operators.registry import (
    MODEL_KEY,
    RUN_KEY,
    build_registry_entries,
    build_run_history,
)
from hazeline.storage.warehouse import Warehouse


def register_versions(warehouse: Warehouse, versions: DataFrame) -> None:
    """Archive new versions and update the registry entries of their models.

    Entries are derived from the archive, so repeated or partial loads don't skew the counts.
    """
    warehouse.station_registry.append(
        build_registry_entries(
            _archive_and_get_versions(warehouse, versions, MODEL_KEY)
        )
    )


def record_runs(warehouse: Warehouse, versions: DataFrame) -> None:
    """Archive new versions and rebuild their training run records, including late arrivals."""
    warehouse.station_runs.append(
        build_run_history(_archive_and_get_versions(warehouse, versions, RUN_KEY))
    )


def _archive_and_get_versions(
    warehouse: Warehouse, versions: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Archive new versions and return all archived rows matching ``versions`` on ``join_keys``."""
    archive = warehouse.station_archive
    archive.append_new(versions, ["version_id"])
    return archive.read().join(
        versions.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def backtest_stations(warehouse: Warehouse, matrix: DataFrame) -> DataFrame:
    """Fit, evaluate and store a ridge model per station, and return the fitted models' metrics.

    The stored table also includes stations that were skipped for insufficient data.
    """
    warehouse.station_models.replace(station_backtests(matrix))
    return (
        warehouse.station_models.read()
        .filter(~col("skipped"))
        .select(
            *("station_id", "train_rows", "test_rows"),
            *("train_rmse", "test_rmse", "test_mae", "test_r2"),
        )
    )

"""Test the output written by the reporting jobs."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from hazeline.plans.dashboard import run_dashboard_refresh
from hazeline.plans.exploration import run_exploration
from hazeline.queries import inputs
from hazeline.queries.inputs import AS_OF
from hazeline.storage.warehouse import Warehouse
from tests.building import collect_sorted_rows


def get_report_folder(warehouse: Warehouse) -> Path:
    return Path(warehouse.runs.read().first().facts["folder"])


def read_csv(folder: Path) -> pd.DataFrame:
    (csv_path,) = folder.glob("*.csv")
    return pd.read_csv(csv_path)


def test_exploration_writes_all_tables(spark, awkward_folder, warehouse):
    run_exploration(warehouse, inputs.hour_source(spark, awkward_folder), AS_OF)
    table_paths = get_report_folder(warehouse).iterdir()
    row_counts = {path.name: len(pd.read_parquet(path)) for path in table_paths}
    assert all(row_counts.values())
    assert set(row_counts) >= {
        *(
            "summary",
            "missing_counts",
            "categories",
            "hazardous_periods",
            "histogram",
            "boxplot",
        ),
        *("pollutant_correlations", "days", "moving_average", "hour_profile"),
        "weekday_month_profile",
    }


def test_dashboard_refresh_overwrites_both_tables(spark, sample_folder, warehouse):
    hour_source = inputs.hour_source(spark, sample_folder)
    predictions_df = inputs.table(spark, sample_folder, "predictions")
    run_dashboard_refresh(warehouse, hour_source, predictions_df, AS_OF)
    boosting_rows = collect_sorted_rows(
        warehouse.dashboard.read(), "station_id", "forecast_1"
    )
    run_dashboard_refresh(
        warehouse, hour_source, predictions_df, AS_OF, model_name="ridge"
    )
    ridge_rows = collect_sorted_rows(
        warehouse.dashboard.read(), "station_id", "forecast_1"
    )
    assert len(ridge_rows) == len(boosting_rows) and ridge_rows != boosting_rows
    expected_history_count = sum(
        count
        for (count,) in collect_sorted_rows(warehouse.dashboard.read(), "record_count")
    )
    assert warehouse.dashboard_history.read().count() == expected_history_count

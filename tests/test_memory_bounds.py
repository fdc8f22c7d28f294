"""Test that hourly data is never broadcast and partition sizes stay bounded as input grows."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from hazeline.queries.catalogue import QUERIES
from tests.comparing import assert_same_rows

TASK_ROWS = 200
HOURS_BROADCAST_PATTERN = r"BroadcastHashJoin .*(time_text|hour_start)"
HOURS_REPARTITION_PATTERN = (
    r"hashpartitioning\(station_id\S+ hour_start\S+ \d\d\), REPARTITION_BY_NUM"
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def run(spark, sample_folder):
    return lambda name: QUERIES[name](spark, sample_folder)


@pytest.fixture
def plans_of(run, monkeypatch):
    """Provide a function that returns the physical plans of a query and its Parquet writes."""
    write_plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs) -> None:
        write_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return lambda name: "\n".join([get_physical_plan(run(name)), *write_plans])


@pytest.fixture
def shrink_tasks(monkeypatch):
    """Provide a function that lowers thresholds so small inputs are partitioned like large ones."""

    def lower_thresholds() -> None:
        monkeypatch.setattr("hazeline.operators.partitions.SMALL_INPUT_BYTES", 0)
        monkeypatch.setattr("hazeline.operators.partitions.TASK_ROWS", TASK_ROWS)

    return lower_thresholds


@pytest.fixture
def task_sizes(run, shrink_tasks):
    """Provide a function that counts rows per partition and checks shrinking preserves results."""

    def get_partition_sizes(name: str) -> list[int]:
        expected_df = run(name)
        shrink_tasks()
        result_df = run(name)
        assert_same_rows(result_df, expected_df)
        return [
            size
            for _, size in result_df.groupBy(spark_partition_id()).count().collect()
        ]

    return get_partition_sizes


def test_backfill_does_not_broadcast_hourly_data(plans_of):
    assert not re.search(HOURS_BROADCAST_PATTERN, plans_of("history_backfill"))


def test_exploded_weather_is_not_broadcast_despite_small_files(plans_of):
    assert "Broadcast" not in plans_of("history_merge_weather")


def test_serving_run_does_not_broadcast_hourly_data(plans_of):
    assert not re.search(HOURS_BROADCAST_PATTERN, plans_of("landing_to_dashboard"))


def test_merge_backfill_does_not_broadcast_hourly_data(plans_of):
    assert not re.search(HOURS_BROADCAST_PATTERN, plans_of("history_backfill_merge"))


def test_range_read_has_bounded_partitions(task_sizes):
    assert max(task_sizes("feature_range_read")) < 1.5 * TASK_ROWS


def test_hourly_upsert_has_bounded_partitions(task_sizes):
    assert max(task_sizes("hourly_upsert")) < 1.5 * TASK_ROWS


def test_hourly_ingest_repartitions_incoming_and_stored_rows(plans_of, shrink_tasks):
    shrink_tasks()
    assert len(re.findall(HOURS_REPARTITION_PATTERN, plans_of("hourly_ingest"))) == 2


def test_wide_feature_partition_count_scales_with_input(task_sizes, plans_of):
    assert len(task_sizes("wide_feature_table")) > 1
    assert plans_of("wide_feature_table").count("REPARTITION_BY_NUM") == 2


def test_weekly_report_repartitions_readings(plans_of, shrink_tasks):
    shrink_tasks()
    assert re.search(HOURS_REPARTITION_PATTERN, plans_of("weekly_eda_report"))


def test_deduplication_has_bounded_partitions(task_sizes):
    assert max(task_sizes("dedup_last_arrival")) < 1.5 * TASK_ROWS


def test_ingest_repartitions_responses_and_station_joins(
    run, plans_of, shrink_tasks, large_tables
):
    expected_df = run("hourly_ingest")
    shrink_tasks()
    plans = plans_of("hourly_ingest")
    for key in ("station_id", "poll_id"):
        assert re.search(
            rf"hashpartitioning\({key}\S+ \d+\), REPARTITION_BY_NUM", plans
        )
    assert_same_rows(run("hourly_ingest"), expected_df)


def test_weekly_report_sorts_and_ranks_in_bounded_partitions(
    run, shrink_tasks, request
):
    expected_df = run("weekly_eda_report")
    shrink_tasks()
    # Request the fixture here so that plans from the baseline run are not recorded.
    plans = request.getfixturevalue("plans_of")("weekly_eda_report")
    assert "REPARTITION_BY_COL" not in plans
    assert (
        len(
            re.findall(
                r"hashpartitioning\(station_id\S+ \d+\), REPARTITION_BY_NUM", plans
            )
        )
        == 4
    )
    assert_same_rows(run("weekly_eda_report"), expected_df)

"""Test physical plan properties that determine performance at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from hazeline.queries.catalogue import QUERIES

MAX_SHUFFLES = {
    "repair_readings": 0,
    "alert_log_entries": 0,
    "current_air_readings": 1,
    "source_fallback": 1,
    "weather_history_hours": 1,
    "dedup_last_arrival": 1,
    "lag_features": 1,
    "pollutant_correlation": 1,
    "wide_feature_table": 2,
}


@pytest.fixture
def plan_of(spark, sample_folder):
    def explain(name: str) -> str:
        with redirect_stdout(io.StringIO()) as stdout:
            QUERIES[name](spark, sample_folder).explain("formatted")
        return stdout.getvalue()

    return explain


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_shuffle_count_is_within_limit(plan_of, name):
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(name))) <= MAX_SHUFFLES[name]


def test_training_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("feature_validity")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThanOrEqual\(ts", plan
    )
    assert "pm25" not in plan


@pytest.mark.parametrize(
    "name", ["inference_vector", "forecast_on_demand", "latest_features"]
)
def test_history_scan_is_bounded_and_shuffles_only_inactive_stations(plan_of, name):
    plan = plan_of(name)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(ts,2025-02-26", plan)
    assert plan.index("Join type: LeftAnti") < plan.index("partial_max_by")


@pytest.mark.parametrize(
    "name", ["current_status", "hazardous_periods", "recent_predictions"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["feed_readings", "air_history_hours", "backfill_dry_run"]
)
def test_response_body_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


@pytest.mark.parametrize("name", ["feature_rows", "source_fallback", "median_impute"])
def test_unbounded_tables_are_not_force_broadcast(large_tables, plan_of, name):
    assert "Broadcast" not in plan_of(name)


def test_history_responses_are_not_reshuffled_after_explode(large_tables, plan_of):
    assert len(re.findall(r"\(\d+\) Exchange", plan_of("history_merge_weather"))) == 2

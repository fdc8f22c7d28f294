"""Test the landing-to-dashboard serving pipeline, forecast backtesting and model selection."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import mean

import pytest
from pyspark.sql.functions import col

from hazeline.ml.models import Model
from hazeline.ml.scaling import Scaler
from hazeline.plans.registry import BEST, select_entries
from hazeline.plans.runs import JobFailed
from hazeline.plans.serving import run_serving
from hazeline.queries import forecasts, ingest, training
from hazeline.queries.inputs import AS_OF
from tests.building import (
    make_response,
    at,
    grid,
    make_reading,
    make_request,
    collect_sorted_rows,
)


def make_linear_model(
    name: str, intercept: float, r2: float | None = None, **weights: float
) -> dict:
    scaler = Scaler(list(weights), [0.0] * len(weights), [1.0] * len(weights))
    row = Model(name, scaler, intercept, list(weights.values())).to_row()
    return row | {"metrics": {"test_r2": r2}}


def test_best_model_selection_prefers_flag_then_highest_r2(inbox):
    scores = {"a": float("nan"), "b": 0.8, "c": 0.8, "d": 0.1}
    inbox.land(
        served_models=[
            make_linear_model(name, 0, r2, hour=1.0) for name, r2 in scores.items()
        ]
    )
    models_df = inbox.read("served_models")
    flagged_df = models_df.withColumn("is_best", col("model_name").isin("a", "d"))
    for df, selector, name in (
        (models_df, BEST, "b"),
        (flagged_df, BEST, "d"),
        (flagged_df, "c", "c"),
    ):
        assert collect_sorted_rows(select_entries(df, selector), "model_name") == [
            (name,)
        ]
    with pytest.raises(JobFailed, match="'e'"):
        select_entries(models_df, "e")


def test_dashboard_includes_all_sources_and_best_model_forecasts(inbox, warehouse):
    inbox.land(
        readings=[
            make_reading(1, aqi=70),
            make_reading(2, at(days=30), aqi=None),
            make_reading(3, at(days=-400), station_id=2, aqi=140),
        ],
        air_history=[
            make_request(1, ["2025-02-20T11:00", "2025-02-20T12:00"], us_aqi=[10, 11])
        ],
        air_polls=[make_response(1, grid(us_aqi=40))],
    )

    def refresh_dashboard() -> list[tuple]:
        run_serving(warehouse, inbox, inbox.read("served_models"), AS_OF)
        columns = (
            "station_id",
            "stored_hours",
            "current_aqi",
            "record_count",
            "mean_aqi",
        )
        return collect_sorted_rows(
            warehouse.dashboard.read(),
            *columns,
            "model_name",
            "forecast_1",
            "category_1",
        )

    assert refresh_dashboard() == [
        (1, 3, 40, 2, 25, None, None, None),
        (2, 1, 140, 0, None, None, None, None),
    ]
    models = [
        make_linear_model("rising", 10.04, 0.9, aqi_lag_1h=1.0),
        make_linear_model("flat", 30, 0.1, hour=0.0),
    ]
    inbox.land(served_models=models)
    # 50.04 is displayed as 50.0, but its category is based on the unrounded value.
    assert refresh_dashboard() == [
        (1, 3, 40, 2, 25, "rising", 50.0, "Moderate"),
        (2, 1, 140, 0, None, "rising", 150.0, "Unhealthy"),
    ]
    with pytest.raises(JobFailed):
        run_serving(warehouse, inbox, inbox.read("served_models"), AS_OF, "unknown")


def test_station_inactive_for_a_year_keeps_inference_vector_and_latest_features(
    spark, inbox
):
    stale_readings = [make_reading(n, at(days=-400, hours=n), aqi=n) for n in (1, 2, 3)]
    inbox.land(readings=[*stale_readings, make_reading(4, AS_OF, aqi=None)])
    vector_df = forecasts.inference_vector(spark, inbox.folder)
    assert collect_sorted_rows(vector_df, "current_aqi", "history_rows") == [(3, 0)]
    latest_df = ingest.latest_features(spark, inbox.folder, count=3)
    assert collect_sorted_rows(latest_df, "rank_no", "aqi") == [
        (1, None),
        (2, 3),
        (3, 2),
    ]


def test_backtest_matches_nightly_point_in_time_replay(spark, inbox):
    rng = random.Random(3)
    start = datetime(2025, 2, 12)
    rows = []
    for station_id, step in ((1, 1), (2, 12), (3, 84)):
        for hour in [*range(12, 24 * 20, step)] * 2:
            ts = start + timedelta(hours=hour, minutes=rng.choice([0, 0, 30]))
            received_at = ts + timedelta(
                hours=rng.choice([-30, 0, 0, 0, 1, 12, 40, 200])
            )
            aqi = rng.choice([None, *range(30, 300, 60)])
            rows.append(
                {
                    "ts": ts,
                    "station_id": station_id,
                    "aqi": aqi,
                    "received_at": received_at,
                }
            )
    rng.shuffle(rows)
    model = make_linear_model(
        "m", 0, aqi_rolling_mean_12h=0.5, day=1.0, temperature=1.0
    )
    inbox.land(
        readings=[make_reading(n, **row) for n, row in enumerate(rows)],
        served_models=[model],
    )

    def get_hourly_series(station_id: int, as_of: datetime) -> dict:
        station_rows = (
            r
            for r in rows
            if r["station_id"] == station_id and r["received_at"] <= as_of
        )
        latest_by_hour = {row["ts"].replace(minute=0): row for row in station_rows}
        return {hour: row for hour, row in sorted(latest_by_hour.items()) if row["aqi"]}

    abs_errors = defaultdict(list)
    for station_id in (1, 2, 3):
        actuals = get_hourly_series(station_id, datetime.max)
        for origin in (AS_OF - timedelta(days=days_ago) for days_ago in range(25)):
            history = [
                row
                for row in get_hourly_series(station_id, origin).values()
                if row["ts"] <= origin
            ]
            recent_aqi = [
                row["aqi"] for row in history if row["ts"] >= origin - timedelta(days=2)
            ]
            for day_no in (1, 2, 3) if history else ():
                rolling_mean = (
                    mean(recent_aqi[-12:])
                    if len(recent_aqi) >= 24
                    else history[-1]["aqi"]
                )
                if (noon := origin + timedelta(days=day_no, hours=12)) in actuals:
                    predictions = (
                        0.5 * rolling_mean + noon.day + 20,
                        history[-1]["aqi"],
                    )
                    abs_errors[station_id, day_no].append(
                        [abs(p - actuals[noon]["aqi"]) for p in predictions]
                    )
    result_df = forecasts.forecast_backtest(spark, inbox.folder)
    assert collect_sorted_rows(
        result_df, "station_id", "day_no", "pair_count", "mae", "baseline_mae"
    ) == [
        pytest.approx((*key, len(pairs), *map(mean, zip(*pairs))))
        for key, pairs in sorted(abs_errors.items())
    ]


def test_training_checks_at_threshold_boundaries(spark, inbox):
    counts_by_station = {
        1: (0, 99),
        2: (100, 0),
        3: (75, 25),
        4: (74, 26),
        5: (57, 43),
        6: (56, 44),
    }
    station_times = [
        (station_id, at(days=day_offset, hours=hour))
        for station_id, counts in counts_by_station.items()
        for day_offset, count in zip((-300, 0), counts)
        for hour in range(count)
    ]
    readings = [
        make_reading(n, ts, station_id=station_id)
        for n, (station_id, ts) in enumerate(station_times)
    ]
    inbox.land(
        readings=[*readings, make_reading(-1, None, station_id=7)],
        stations=[{"station_id": 8}],
    )
    checks = (
        training.training_check_status(spark, inbox.folder)
        .orderBy("station_id")
        .collect()
    )
    assert [row[4:8] for row in checks] == [
        ("FAILED", None, None, False),
        ("SUCCESS", "FAILED", None, False),
        ("SUCCESS", "SUCCESS", "FAILED", False),
        *[("SUCCESS", "SUCCESS", "WARNING", True)] * 2,
        ("SUCCESS", "SUCCESS", "SUCCESS", True),
        *[("FAILED", None, None, False)] * 2,
    ]
    for row, count in zip(checks, ("99", "0", "1", "2", "19", None, "0", "0")):
        assert count in row.message.split() if count else row.message is None

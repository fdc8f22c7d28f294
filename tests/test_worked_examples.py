"""Test queries against small examples computed by hand, independently of the SQL statements."""

import pytest

from hazeline.queries import exploration, forecasts, registry
from tests.building import at, make_reading, collect_sorted_rows


def collect_query_rows(query, inbox) -> list[tuple]:
    result_df = query(inbox.spark, inbox.folder)
    return collect_sorted_rows(result_df, *result_df.columns)


def test_box_plot_and_histogram(inbox):
    inbox.land(
        readings=[
            make_reading(n, aqi=aqi) for n, aqi in enumerate([0, 50, 52, 56, 60, 300])
        ]
    )
    assert collect_query_rows(exploration.aqi_boxplot, inbox) == [
        (1, 6, 50.5, 54, 59, 50, 60, 1, 1)
    ]
    bins = collect_query_rows(exploration.aqi_histogram, inbox)
    non_empty_bins = [(0, 0, 10, 1), (5, 50, 60, 3), (6, 60, 70, 1), (29, 290, 300, 1)]
    assert len(bins) == 30 and [row[1:] for row in bins if row[-1]] == non_empty_bins


def test_profiles_by_hour_weekday_and_month(inbox):
    values = [(at(), 10), (at(days=1), 20), (at(days=14), 30), (at(hours=1), 20)]
    inbox.land(
        readings=[make_reading(n, ts, aqi=aqi) for n, (ts, aqi) in enumerate(values)]
    )
    assert collect_query_rows(exploration.hourly_profile, inbox) == [
        (1, 12, 3, 20, 10, 10, 30, True, True),
        (1, 13, 1, 20, None, None, None, False, False),
    ]
    assert collect_query_rows(exploration.weekday_month_profile, inbox) == [
        (1, "month", 2, "Feb", 3, pytest.approx(50 / 3), False, True),
        (1, "month", 3, "Mar", 1, 30, True, False),
        (1, "weekday", 3, "Thursday", 3, 20, True, True),
        (1, "weekday", 4, "Friday", 1, 20, False, False),
    ]


def test_registry_queries_on_station_model_archive(inbox):
    versions = [(1, "gradient_boosting", True, 0.9), (1, "ridge", False, 0.7)]
    versions += [(2, "gradient_boosting", False, 0.5), (2, "ridge", True, 0.25)]
    inbox.land(
        model_archive=[
            {
                "version_id": n,
                "station_id": 1,
                "run_id": run_id,
                "model_name": name,
                "is_best": is_best,
            }
            | {
                "archived_at": at(days=run_id),
                "feature_names": ["hour"],
                "metrics": {"test_r2": r2},
            }
            for n, (run_id, name, is_best, r2) in enumerate(versions)
        ]
    )
    assert collect_query_rows(registry.best_model, inbox) == [
        (1, "ridge", 3, 0.25, "flag")
    ]
    assert collect_query_rows(registry.model_options, inbox) == [
        (
            1,
            "gradient_boosting",
            2,
            "Gradient Boosting",
            "Gradient Boosting (R2=0.5000)",
            False,
        ),
        (1, "ridge", 1, "Ridge", "Ridge (BEST - R2=0.2500)", True),
    ]
    assert [row[1:3] for row in collect_query_rows(registry.model_versions, inbox)] == [
        (1, 2),
        (2, 0),
    ]
    assert [
        row[1:7] for row in collect_query_rows(registry.recent_training_runs, inbox)
    ] == [
        (1, 2, at(days=2), 2, "ridge", 0.25),
        (2, 1, at(days=1), 2, "gradient_boosting", 0.9),
    ]


def test_saved_forecasts_and_their_accuracy(inbox):
    def make_prediction(prediction_id: int, aqi: float) -> dict:
        daily_forecasts = [
            {"day_no": 1, "for_date": f"2025-02-2{prediction_id}", "aqi": aqi}
        ]
        model_predictions = [{"model_name": "ridge", "predictions": daily_forecasts}]
        row = {
            "prediction_id": prediction_id,
            "station_id": 1,
            "saved_at": at(days=prediction_id),
        }
        return row | {"all_model_predictions": model_predictions}

    inbox.land(
        predictions=[
            make_prediction(0, 41),
            make_prediction(1, 53),
            make_prediction(2, 101),
        ],
        readings=[
            make_reading(0, aqi=40),
            make_reading(1, at(days=1), aqi=60),
            make_reading(2, at(days=-100)),
        ],
    )
    assert collect_query_rows(forecasts.forecast_accuracy, inbox) == [
        ("ridge", 1, 2, 5, 4, 0.75)
    ]
    (latest_row,) = collect_query_rows(forecasts.latest_prediction, inbox)
    assert latest_row[-2:] == (101, "Unhealthy for Sensitive Groups")
    assert collect_query_rows(forecasts.aqi_history, inbox) == [
        (1, at(), 40),
        (1, at(days=1), 60),
    ]

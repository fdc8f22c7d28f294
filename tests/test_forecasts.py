"""Test forecasts against a row-by-row reference recurrence, and the daily run end to end."""

from bisect import bisect_left
from collections import defaultdict
from dataclasses import replace
from datetime import date
from statistics import mean, median, pstdev

import pytest
from pyspark.sql.functions import lit

from hazeline.columns import AQI_LAGS, AQI_ROLLING_MEANS
from hazeline.ml.forecast import on_demand_forecasts
from hazeline.ml.matrix import split_at_random
from hazeline.ml.models import load_models
from hazeline.ml.scoring import compute_error_metrics, score
from hazeline.operators.predictions import explode_forecast_days
from hazeline.plans.forecasting import run_daily, run_forecast
from hazeline.plans.training import summarize_registry, run_training
from hazeline.queries import forecasts, inputs
from hazeline.queries.inputs import AS_OF
from tests.building import at, collect_sorted_rows
from tests.by_hand import coalition_value
from tests.comparing import assert_same_rows

CATEGORIES = (
    *("Good", "Moderate", "Unhealthy for Sensitive Groups"),
    *("Unhealthy", "Very Unhealthy", "Hazardous"),
)


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def collect_forecast_trajectories(spark, folder: str, query):
    """Yield the initial features, model row and daily forecasts for each station and model."""
    trajectories = defaultdict(list)
    for day in query(spark, folder).orderBy("day_no").collect():
        trajectories[day.station_id, day.model_name].append(day)
    models = inputs.table(spark, folder, "served_models").toArrow().to_pylist()
    vectors = forecasts.inference_vector(spark, folder).collect()
    assert len(trajectories) == len(models) * len(vectors) > 0
    for vector in vectors:
        for model in models:
            trajectory = trajectories[vector.station_id, model["model_name"]]
            assert [day.for_date for day in trajectory] == [
                date(2025, 3, n) for n in (2, 3, 4)
            ]
            yield vector.asDict(), model, trajectory


def make_noon_features(day: date) -> dict:
    weekday_features = {
        "day_of_week": day.weekday(),
        "is_weekend": int(day.weekday() >= 5),
    }
    return {
        "hour": 12,
        "day": day.day,
        "month": day.month,
        "year": day.year,
        **weekday_features,
    }


def shift_aqi_lags(features: dict, latest_aqi: float) -> dict:
    return dict(zip(AQI_LAGS, [latest_aqi, *(features[name] for name in AQI_LAGS)]))


def test_daily_forecast_applies_predictions_recursively(spark, folder):
    for x, model, trajectory in collect_forecast_trajectories(
        spark, folder, forecasts.daily_forecast
    ):
        for day in trajectory:
            x |= make_noon_features(day.for_date) | {"time_of_day": 1}
            x["aqi_change_1h"] = x["aqi_lag_1h"] - x["aqi_lag_3h"]
            x["aqi_change_6h"] = x["aqi_lag_1h"] - x["aqi_lag_6h"]
            raw_prediction = coalition_value(model, x)
            prediction = min(
                max(raw_prediction if raw_prediction > 0 else x["recent_aqi"], 20), 500
            )
            assert (day.aqi, day.weekday_name) == (
                round(prediction, 1),
                f"{day.for_date:%A}",
            )
            assert (
                day.category
                == CATEGORIES[bisect_left([50, 100, 150, 200, 300], prediction)]
            )
            assert day.is_best == model["is_best"]
            x |= shift_aqi_lags(x, prediction)
            x["aqi_rolling_mean_6h"] += (prediction - x["aqi_rolling_mean_6h"]) / 6
            x["aqi_rolling_mean_24h"] += (prediction - x["aqi_rolling_mean_24h"]) / 24
        is_worse = day.aqi > x["current_aqi"] * 1.1
        is_better = day.aqi < x["current_aqi"] * 0.9
        trend = "WORSENING" if is_worse else "IMPROVING" if is_better else "STABLE"
        assert {day.trend for day in trajectory} == {trend}


def test_on_demand_forecast_is_consistent_with_returned_weather(spark, folder):
    for x, model, trajectory in collect_forecast_trajectories(
        spark, folder, forecasts.forecast_on_demand
    ):
        history = [x["current_aqi"]]
        x |= dict.fromkeys(AQI_LAGS + AQI_ROLLING_MEANS, history[0])
        x |= {
            "aqi_rolling_std_24h": 0.1 * history[0],
            "aqi_change_1h": 0,
            "aqi_change_6h": 0,
        }
        for day in trajectory:
            assert 0 < abs(day.temperature - x["temperature"]) <= 2
            assert abs(day.humidity - min(max(x["humidity"], 10), 100)) <= 5
            x |= make_noon_features(day.for_date) | {"time_of_day": 2}
            x |= {"temperature": day.temperature, "humidity": day.humidity}
            history.append(
                min(max(coalition_value(model, x), 0), 500)
                * (0.95 if x["is_weekend"] else 1)
            )
            assert day.aqi == round(history[-1], 1)
            x |= shift_aqi_lags(x, history[-1]) | dict.fromkeys(
                AQI_ROLLING_MEANS, mean(history)
            )
            x |= {
                "aqi_rolling_std_24h": pstdev(history),
                "aqi_change_1h": history[-1] - history[-2],
            }
    assert_same_rows(*(forecasts.forecast_on_demand(spark, folder) for _ in range(2)))


def test_failing_model_falls_back_to_current_aqi(spark, sample_folder, served):
    broken_models = [
        replace(served[-1], name="too few weights", coefficients=[1.0]),
        replace(served[-1], name="no number", intercept=float("nan")),
    ]
    vectors_df = forecasts.inference_vector(spark, sample_folder).withColumn(
        "current_aqi", lit(200)
    )
    forecast_df = (
        on_demand_forecasts(vectors_df, broken_models, AS_OF)
        .select("day_no", "aqi")
        .distinct()
    )
    assert collect_sorted_rows(forecast_df, "day_no", "aqi") == [
        (1, 186),
        (2, 192),
        (3, 198),
    ]


def test_exploded_predictions_match_forecast_for_custom_horizon(
    spark, sample_folder, warehouse
):
    hour_source = inputs.hour_source(spark, sample_folder)
    models_df = inputs.table(spark, sample_folder, "served_models")
    forecast_df = run_forecast(warehouse, hour_source, models_df, AS_OF, horizon=14)
    predictions_df = warehouse.predictions.read()
    exploded_df = explode_forecast_days(predictions_df).filter("day_index + 1 = day_no")
    common_columns = [
        "station_id",
        "model_name",
        "day_no",
        "for_date",
        "aqi",
        "is_best",
        "current_aqi",
    ]
    assert_same_rows(
        exploded_df.select(common_columns), forecast_df.select(common_columns)
    )
    for record in predictions_df.collect():
        (best,) = [entry for entry in record.all_model_predictions if entry.is_best]
        assert (record.best_model, record.predictions) == (
            best.model_name,
            best.predictions,
        )
        assert record.prediction_horizon_days == 14


def test_registered_models_reproduce_their_metrics(
    spark, sample_folder, warehouse, matrix, monkeypatch
):
    monkeypatch.setattr(inputs, "scratch_warehouse", lambda _: warehouse)
    forecast_rows = forecasts.retrain_and_forecast(spark, sample_folder).collect()
    summary = {row.model_name: row for row in summarize_registry(warehouse).collect()}
    assert set(summary) == {"random_forest", "gradient_boosting", "ridge"}
    best_model_name = max(summary.values(), key=lambda row: row.test_r2).model_name
    assert {day.model_name for day in forecast_rows if day.is_best} == {best_model_name}
    reloaded_models = load_models(warehouse.models.read())
    for row in compute_error_metrics(
        score(split_at_random(matrix), reloaded_models), "side"
    ).collect():
        saved_metrics = [
            summary[row.model_name][f"{row.side}_{m}"]
            for m in ("rows", "rmse", "mae", "r2")
        ]
        assert saved_metrics == pytest.approx(
            [row.row_count, row.rmse, row.mae, row.r2]
        )
    for name in summary:
        next_day_rows = [
            day for day in forecast_rows if (day.model_name, day.day_no) == (name, 1)
        ]
        assert median(abs(day.aqi - day.current_aqi) for day in next_day_rows) <= 25

"""Queries that generate, serve and evaluate forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.ml.forecast import build_inference_vectors, on_demand_forecasts
from hazeline.operators import predictions, serving
from hazeline.operators.quality import with_category
from hazeline.period import Period
from hazeline.plans.dashboard import (
    DEFAULT_MODEL,
    DASHBOARD_HISTORY_DAYS,
    run_dashboard_refresh,
)
from hazeline.plans.forecasting import (
    FORECAST_SCHEMA,
    run_daily,
    run_forecast,
    run_forecast_backtest,
)
from hazeline.plans.runs import JobFailed
from hazeline.plans.serving import run_serving
from hazeline.queries import inputs
from hazeline.queries.inputs import AS_OF
from hazeline.session import create_small_df
from hazeline.sources.tables import LandingZone


def inference_vector(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each station's inference features: current conditions and recent AQI history."""
    return build_inference_vectors(inputs.hour_source(spark, folder), as_of).drop(
        "origin"
    )


def daily_forecast(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Generate and save a three-day forecast for every station and served model."""
    warehouse = inputs.scratch_warehouse(spark)
    hour_source = inputs.hour_source(spark, folder)
    models_df = inputs.table(spark, folder, "served_models")
    try:
        return run_forecast(warehouse, hour_source, models_df, as_of)
    except JobFailed:
        return create_small_df(spark, FORECAST_SCHEMA)


def retrain_and_forecast(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Retrain and register the daily models, then forecast three days with the new versions."""
    warehouse = inputs.scratch_warehouse(spark)
    try:
        forecast_df = run_daily(warehouse, inputs.hour_source(spark, folder), as_of)
    except JobFailed:
        forecast_df = create_small_df(spark, FORECAST_SCHEMA)
    return forecast_df.select(
        "station_id",
        "model_name",
        "day_no",
        "for_date",
        "current_aqi",
        "aqi",
        "is_best",
    )


def forecast_on_demand(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast three days from current conditions, with weather drift and a weekend reduction."""
    vectors_df = build_inference_vectors(inputs.hour_source(spark, folder), as_of)
    return on_demand_forecasts(vectors_df, inputs.served_models(spark, folder), as_of)


def forecast_backtest(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backtest nightly forecasts and return errors per served model, station and horizon."""
    readings_df = inputs.readings(spark, folder)
    models_df = inputs.table(spark, folder, "served_models")
    return run_forecast_backtest(
        inputs.scratch_warehouse(spark), readings_df, models_df, as_of
    )


def recent_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's ten latest forecast records, exploded by model and day."""
    return predictions.get_recent_forecast_days(
        inputs.table(spark, folder, "predictions")
    )


def latest_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's last saved forecast, exploded by model and day, with AQI categories."""
    latest_df = predictions.get_last_saved_records(
        inputs.table(spark, folder, "predictions")
    )
    return with_category(predictions.explode_forecast_days(latest_df)).select(
        *(
            "station_id",
            "model_index",
            "day_index",
            "prediction_id",
            "saved_at",
            "current_aqi",
        ),
        *("model_name", "is_best", "day_no", "for_date", "aqi", "category"),
    )


def selected_model_forecast(
    spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Return chart points per station: the current AQI, then the model's last saved forecast."""
    return predictions.build_chart_points(
        inputs.table(spark, folder, "predictions"), model_name
    )


def forecast_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the air quality trend of each saved forecast as worsening, improving or stable."""
    return predictions.compute_forecast_trends(
        inputs.table(spark, folder, "predictions")
    )


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the errors of saved forecasts against the observed AQI, per model and horizon."""
    predictions_df = inputs.table(spark, folder, "predictions")
    return predictions.compute_forecast_accuracy(
        predictions_df, inputs.hours(spark, folder)
    )


def current_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's latest reading with its health category and advisory urgency."""
    return serving.current_status(inputs.readings(spark, folder))


def aqi_history(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return each station's stored AQI for the last 90 days as history chart points."""
    period = Period.ending(as_of, DASHBOARD_HISTORY_DAYS)
    return serving.aqi_history(inputs.hours(spark, folder, period), period)


def dashboard_refresh(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh the dashboard and return each station's current status, forecast and 90-day stats."""
    warehouse = inputs.scratch_warehouse(spark)
    predictions_df = inputs.table(spark, folder, "predictions")
    run_dashboard_refresh(
        warehouse, inputs.hour_source(spark, folder), predictions_df, as_of
    )
    category_columns = (f"category_{day}" for day in serving.DASHBOARD_FORECAST_DAYS)
    return warehouse.dashboard.read().drop(
        "stored_hours", "model_name", *category_columns
    )


def landing_to_dashboard(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest readings, history and polls, then return the dashboard with the best model's forecast."""
    warehouse = inputs.scratch_warehouse(spark)
    landing = LandingZone(spark, folder)
    run_serving(warehouse, landing, landing.read("served_models"), as_of)
    return warehouse.dashboard.read()

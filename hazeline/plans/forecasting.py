"""Daily forecast jobs: standalone, after retraining, or as a backtest over past dates."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, isnull

from hazeline.functions.aggregates import regression_metrics
from hazeline.ml.forecast import (
    HORIZON_DAYS,
    daily_forecasts,
    build_inference_vectors,
    build_prediction_records,
    build_origin_vectors,
)
from hazeline.ml.learners import DAILY_LEARNERS, Learner
from hazeline.ml.matrix import TRAINING_DAYS
from hazeline.ml.models import load_models
from hazeline.operators.hourly import HISTORY_DAYS, HourSource
from hazeline.operators.predictions import get_noon_actuals
from hazeline.operators.replay import build_hour_versions, get_hours_as_of_origins
from hazeline.period import utc_now
from hazeline.plans.runs import JobFailed, tracked_run
from hazeline.plans.training import run_training
from hazeline.storage.scratch import stage
from hazeline.storage.warehouse import Warehouse

FORECAST_SCHEMA = """
    station_id bigint, model_name string, day_no int, for_date date, weekday_name string,
    aqi double, category string, is_best boolean, current_aqi int, trend string"""


def run_forecast(
    warehouse: Warehouse,
    hour_source: HourSource,
    model_table: DataFrame,
    as_of: datetime,
    horizon: int = HORIZON_DAYS,
    resume: bool = False,
) -> DataFrame:
    """Forecast every station with every model and return the daily forecasts.

    Appends one prediction record per station. With ``resume``, stations that already have a
    record for ``as_of`` are not written again.
    """
    with tracked_run(warehouse, "forecast") as run:
        with run.step("models"):
            models = load_models(model_table)
            if not models:
                raise JobFailed("no model is in service")
        with run.step("forecast"):
            vectors = build_inference_vectors(hour_source, as_of)
            forecasts = stage(daily_forecasts(vectors, models, horizon))
            if forecasts.isEmpty():
                raise JobFailed(f"no station has a reading up to {as_of}")
        with run.step("storage"):
            records = build_prediction_records(forecasts, models, as_of, utc_now())
            if resume:
                warehouse.predictions.append_new(records, ["station_id", "ts"])
            else:
                warehouse.predictions.append(records)
    return forecasts


def run_daily(
    warehouse: Warehouse,
    hour_source: HourSource,
    as_of: datetime,
    days: int = TRAINING_DAYS,
    horizon: int = HORIZON_DAYS,
    learners: Sequence[Learner] = DAILY_LEARNERS,
) -> DataFrame:
    """Retrain, then forecast with the newly registered model versions.

    Idempotent: a rerun for the same ``as_of`` neither retrains nor stores duplicate results.
    """
    run_training(warehouse, hour_source, as_of, days, learners, resume=True)
    return run_forecast(
        warehouse, hour_source, warehouse.models.read(), as_of, horizon, resume=True
    )


def run_forecast_backtest(
    warehouse: Warehouse, readings: DataFrame, model_table: DataFrame, as_of: datetime
) -> DataFrame:
    """Backtest from every midnight up to ``as_of``, using only the readings received by then.

    Forecasts that have an actual value are written to a report folder, not the predictions table.
    Returns error metrics by station, model and lead time, with a persistence baseline's MAE.
    """
    with tracked_run(warehouse, "forecast_backtest") as run, run.step("report"):
        versions = stage(build_hour_versions(readings))
        history_start = col("origin").cast("timestamp_ntz") - timedelta(
            days=HISTORY_DAYS
        )
        point_in_time_hours = get_hours_as_of_origins(versions, as_of.date())
        vectors = build_origin_vectors(point_in_time_hours, col("ts") >= history_start)
        actuals = get_noon_actuals(versions.filter(isnull("replaced_on")))
        forecasts_with_actuals = (
            daily_forecasts(vectors, load_models(model_table))
            .join(actuals, ["station_id", "for_date"])
            .withColumn("origin", date_sub("for_date", "day_no"))
        )
        report = warehouse.report(run.job, run.run_id)
        run.note(folder=report.folder)
        pairs = report.table("pairs", forecasts_with_actuals)
    actual = col("actual")
    return pairs.groupBy("station_id", "model_name", "day_no").agg(
        count("*").alias("pair_count"),
        *regression_metrics(actual, col("aqi")),
        avg(F.abs(col("current_aqi").cast("double") - actual)).alias("baseline_mae"),
    )

"""End-to-end pipeline from the landing zone to the dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from hazeline.operators.serving import get_forecast_categories
from hazeline.plans.backfill import run_backfill
from hazeline.plans.dashboard import run_dashboard_refresh
from hazeline.plans.forecasting import run_forecast
from hazeline.plans.ingest import upsert_readings, run_hourly_ingest
from hazeline.plans.registry import BEST, select_entries
from hazeline.plans.runs import JobFailed, Run, tracked_run
from hazeline.sources.tables import LandingZone
from hazeline.storage.warehouse import Warehouse


def run_serving(
    warehouse: Warehouse,
    landing: LandingZone,
    model_table: DataFrame,
    as_of: datetime,
    model_choice: str = BEST,
) -> Run:
    """Ingest readings, history and polls in order, then forecast and refresh the dashboard.

    An unknown ``model_choice`` fails before any data is ingested. A source with no usable rows or
    an empty model table only produces a warning, and the dashboard shows the available data.
    """
    hour_source = warehouse.stored_hours
    with tracked_run(warehouse, "serving") as run:
        model_name = None
        with run.step("model", warn_on=JobFailed if model_choice == BEST else ()):
            model_name = (
                select_entries(model_table, model_choice)
                .select("model_name")
                .first()[0]
            )
        with run.step("readings"):
            upsert_readings(
                warehouse, landing.read("readings"), landing.read("stations")
            )
        with run.step("history", warn_on=JobFailed):
            run_backfill(warehouse, landing, keep_existing=True)
        with run.step("polls", warn_on=JobFailed):
            run_hourly_ingest(warehouse, landing)
        with run.step("forecast", warn_on=JobFailed):
            run_forecast(warehouse, hour_source, model_table, as_of)
        with run.step("dashboard"):
            predictions = warehouse.predictions.read().filter(
                lit(model_name is not None)
            )
            hour_counts = (
                hour_source(None)
                .groupBy("station_id")
                .agg(count("*").alias("stored_hours"))
            )
            details = hour_counts.join(
                get_forecast_categories(predictions, model_name), "station_id", "left"
            )
            run_dashboard_refresh(
                warehouse, hour_source, predictions, as_of, model_name, details
            )
    return run

"""Refresh the dashboard's serving tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from hazeline.operators.hourly import HourSource, get_recent_hours
from hazeline.operators.predictions import build_chart_points
from hazeline.operators.serving import aqi_history, build_dashboard_rows, shown_hours
from hazeline.period import Period
from hazeline.plans.runs import Run, tracked_run
from hazeline.storage.warehouse import Warehouse

DEFAULT_MODEL = "gradient_boosting"
DASHBOARD_HISTORY_DAYS = 90


def run_dashboard_refresh(
    warehouse: Warehouse,
    hour_source: HourSource,
    predictions: DataFrame,
    as_of: datetime,
    model_name: str | None = DEFAULT_MODEL,
    station_details: DataFrame | None = None,
) -> Run:
    """Overwrite each station's dashboard row and its AQI history for the last 90 days.

    ``station_details`` supplies the optional columns for each station; without it they are null.
    """
    period = Period.ending(as_of, DASHBOARD_HISTORY_DAYS)
    with tracked_run(warehouse, "dashboard_refresh") as run:
        with run.step("history"):
            warehouse.dashboard_history.replace(
                aqi_history(hour_source(period), period)
            )
        with run.step("summary"):
            recent_hours = get_recent_hours(hour_source, period, shown_hours)
            dashboard_df = build_dashboard_rows(
                recent_hours, build_chart_points(predictions, model_name), period
            )
            if station_details is not None:
                dashboard_df = dashboard_df.join(station_details, "station_id", "left")
            warehouse.dashboard.replace(dashboard_df)
    return run

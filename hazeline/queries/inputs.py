"""Shared input loaders for the built-in queries."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazeline.ml.matrix import TRAINING_DAYS, build_training_matrix
from hazeline.ml.models import Model, load_models
from hazeline.operators.hourly import HourSource, hourly_series
from hazeline.period import Period
from hazeline.sources.tables import LandingZone
from hazeline.storage.scratch import create_scratch_dir
from hazeline.storage.warehouse import Warehouse

# Default reference time that queries use as "now".
AS_OF = datetime(2025, 3, 1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from the landing zone."""
    return LandingZone(spark, folder).read(name)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read all readings, including duplicates."""
    return table(spark, folder, "readings")


def hour_source(spark: SparkSession, folder: str) -> HourSource:
    """Wrap the readings in an ``HourSource``, the interface jobs use to read the feature store."""
    return partial(hourly_series, readings(spark, folder))


def hours(spark: SparkSession, folder: str, period: Period | None = None) -> DataFrame:
    """Return the readings as an hourly series, optionally limited to ``period``."""
    return hourly_series(readings(spark, folder), period)


def training_hours(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    """Return the hourly series for the last 90 days."""
    return hours(spark, folder, Period.ending(as_of, TRAINING_DAYS))


def matrix(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Build the training matrix for the last 90 days."""
    return build_training_matrix(training_hours(spark, folder, as_of))


def served_models(spark: SparkSession, folder: str) -> list[Model]:
    """Load the served models."""
    return load_models(table(spark, folder, "served_models"))


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty, temporary warehouse that lasts until the application exits."""
    return Warehouse(spark, create_scratch_dir(spark))

"""Feature engineering queries: per-station time series features and the training matrix."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.columns import MEASURES, VALUE_COLUMNS
from hazeline.ml import matrix
from hazeline.operators import series
from hazeline.operators.encoding import one_hot_encode
from hazeline.plans.training import standardize
from hazeline.queries import inputs
from hazeline.queries.inputs import AS_OF
from hazeline.storage.scratch import stage

_KEY_COLUMNS = ("reading_id", "station_id", "ts")


def _read_reading_values(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.readings(spark, folder).select(*_KEY_COLUMNS, *VALUE_COLUMNS)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's AQI, particulate, temperature and humidity lags of 1 to 24 rows."""
    return series.with_lags(_read_reading_values(spark, folder)).drop(*VALUE_COLUMNS)


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return rolling means, rolling standard deviations and AQI changes for each reading."""
    return series.with_rolling(_read_reading_values(spark, folder)).drop(*VALUE_COLUMNS)


def fill_forward_backward(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill, then backward-fill, missing values within each station."""
    return series.fill_gaps(_read_reading_values(spark, folder))


def median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values with the station median, falling back to the network median."""
    imputed = series.fill_with_medians(inputs.readings(spark, folder))
    return imputed.select("reading_id", "station_id", *MEASURES)


def one_hot_source(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each reading's data source, dropping the first level."""
    sources = inputs.readings(spark, folder).select("reading_id", "data_source")
    return one_hot_encode(sources, "data_source")


def wide_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return every hourly record with all lag and rolling features and missing values filled."""
    return series.build_wide_features(inputs.hours(spark, folder))


def training_matrix(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the AQI and the 22 median-imputed model features for 90 days of hourly records."""
    return inputs.matrix(spark, folder, as_of)


def feature_validity(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report which model features are populated in more than half of the training rows."""
    hours = inputs.training_hours(spark, folder, as_of)
    return matrix.feature_validity(matrix.build_raw_matrix(hours))


def train_test_split(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Deterministically assign each training matrix row to the 'train' or 'test' set."""
    raw_matrix = matrix.build_raw_matrix(inputs.training_hours(spark, folder, as_of))
    return matrix.split_at_random(stage(raw_matrix.select(*matrix.ROW_KEY)))


def standardize_features(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Split the training matrix by time and standardise it using training set statistics."""
    return standardize(
        inputs.scratch_warehouse(spark), inputs.matrix(spark, folder, as_of)
    )

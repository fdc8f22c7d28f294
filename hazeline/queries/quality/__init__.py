"""Queries that validate, clean and categorize readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, size

from hazeline.columns import VALUE_COLUMNS
from hazeline.functions.aqi import index_of_pm25
from hazeline.operators import quality
from hazeline.plans.ingest import validate_and_store_readings
from hazeline.queries import inputs
from hazeline.session import union_all

_ID_COLUMNS = ("reading_id", "station_id")


def aqi_from_pm25(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the AQI from each reading's PM2.5."""
    derived_aqi = index_of_pm25(col("pm25")).alias("derived_aqi")
    return inputs.readings(spark, folder).select("reading_id", "pm25", derived_aqi)


def derive_missing_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings that have an AQI or PM2.5, deriving the missing value from the other."""
    imputed_df = quality.derive_missing_aqi_or_pm25(inputs.readings(spark, folder))
    return imputed_df.select("reading_id", "aqi", "pm25", "derived")


def aqi_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each reported AQI against its PM2.5, replacing missing or suspicious values."""
    reconciled_df = quality.reconcile_aqi(inputs.readings(spark, folder))
    return reconciled_df.select(
        *_ID_COLUMNS, "reported_aqi", "calculated_aqi", "verdict", "final_aqi"
    )


def repair_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Replace missing, zero and implausible values with defaults, and round the rest."""
    imputed_df = quality.impute_invalid_values(inputs.readings(spark, folder))
    return imputed_df.select(*_ID_COLUMNS, "ts", *VALUE_COLUMNS, "defaults_used")


def validate_required(spark: SparkSession, folder: str) -> DataFrame:
    """Store valid and rejected readings separately, and return both with their missing fields."""
    warehouse = inputs.scratch_warehouse(spark)
    validate_and_store_readings(warehouse, inputs.readings(spark, folder))
    valid_df = warehouse.valid_readings.read().withColumn("missing_fields", array())
    combined_df = union_all([warehouse.rejected_readings.read(), valid_df])
    return combined_df.select(
        *_ID_COLUMNS, (size("missing_fields") == 0).alias("is_valid"), "missing_fields"
    )


def drop_sparse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Keep readings with at least 30% non-null values and fill the remaining nulls with 0."""
    filtered_df = quality.drop_sparse(inputs.readings(spark, folder))
    return filtered_df.select(*_ID_COLUMNS, "ts", "present_count", *VALUE_COLUMNS)


def aqi_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the health category and display colour for each reading with a non-null AQI."""
    aqi_df = (
        inputs.readings(spark, folder)
        .filter(isnotnull("aqi"))
        .select(*_ID_COLUMNS, "aqi")
    )
    return quality.with_category(aqi_df)

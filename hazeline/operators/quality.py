"""Row-level validation, imputation and labelling of readings. None of these operators shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nvl, when

from hazeline.columns import VALUE_COLUMNS
from hazeline.functions import aqi
from hazeline.functions.values import (
    DEFAULTS,
    PLAUSIBLE_RANGES,
    all_not_null,
    count_true,
    null_column_names,
    round_to_stored_precision,
)

REQUIRED_COLUMNS = ("ts", *VALUE_COLUMNS)
MIN_NON_NULL_FRACTION = 0.3


def derive_missing_aqi_or_pm25(readings: DataFrame) -> DataFrame:
    """Derive a missing ``aqi`` or ``pm25`` from the other and drop readings that have neither.

    ``derived`` names the column that was filled in.
    """
    aqi_col, pm25_col = col("aqi"), col("pm25")
    return readings.filter(aqi_col.isNotNull() | pm25_col.isNotNull()).withColumns(
        {
            "aqi": coalesce(aqi_col, aqi.index_of_pm25(pm25_col)),
            "pm25": coalesce(pm25_col, aqi.pm25_of_index(aqi_col)),
            "derived": when(aqi_col.isNull(), "aqi")
            .when(pm25_col.isNull(), "pm25")
            .otherwise("none"),
        }
    )


def reconcile_aqi(readings: DataFrame) -> DataFrame:
    """Compare the reported AQI with the AQI calculated from PM2.5; add ``verdict`` and ``final_aqi``."""
    reported = col("reported_aqi")
    calculated = col("calculated_aqi")
    return (
        readings.withColumnRenamed("aqi", "reported_aqi")
        .withColumn(
            "calculated_aqi", aqi.index_of_pm25(nvl("pm25", lit(DEFAULTS["pm25"])))
        )
        .withColumn("verdict", aqi.verdict(reported, calculated))
        .withColumn("final_aqi", aqi.reconciled(reported, calculated))
    )


def impute_invalid_values(
    readings: DataFrame, check_ranges: bool = True, zero_is_missing: bool = True
) -> DataFrame:
    """Replace null, zero and out-of-range values with defaults, and round the valid values.

    Providers send 0 for missing values. ``defaults_used`` counts the replacements.
    """

    def is_valid(name: str) -> Column:
        value = col(name)
        if check_ranges and name in PLAUSIBLE_RANGES:
            return value.isNotNull() & value.between(*PLAUSIBLE_RANGES[name])
        return (
            value.isNotNull() & (value != 0) if zero_is_missing else value.isNotNull()
        )

    valid_flags = {name: is_valid(name) for name in VALUE_COLUMNS}
    imputed_cols = {
        name: when(
            valid_flags[name], round_to_stored_precision(name, col(name))
        ).otherwise(DEFAULTS[name])
        for name in VALUE_COLUMNS
    }
    imputed_count = len(VALUE_COLUMNS) - count_true(list(valid_flags.values()))
    return readings.withColumns(imputed_cols | {"defaults_used": imputed_count})


def validate(
    readings: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Add ``is_valid`` and ``missing_fields``, which lists the required columns that are null."""
    return readings.withColumns(
        {
            "is_valid": all_not_null(required_columns),
            "missing_fields": null_column_names(required_columns),
        }
    )


def drop_sparse(
    readings: DataFrame, min_fraction: float = MIN_NON_NULL_FRACTION
) -> DataFrame:
    """Drop readings whose non-null fraction is below ``min_fraction``; fill remaining nulls with 0."""
    return (
        readings.withColumn(
            "present_count", count_true([isnotnull(name) for name in VALUE_COLUMNS])
        )
        .filter(col("present_count") >= min_fraction * len(VALUE_COLUMNS))
        .fillna(0, subset=list(VALUE_COLUMNS))
    )


def with_category(df: DataFrame, index: str = "aqi") -> DataFrame:
    """Add the health ``category`` and display ``color`` for the AQI column named by ``index``."""
    aqi_col = col(index)
    return df.withColumns(
        {"category": aqi.category(aqi_col), "color": aqi.color(aqi_col)}
    )

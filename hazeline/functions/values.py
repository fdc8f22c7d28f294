"""Scalar column helpers for rounding, default values and deterministic random numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    bround,
    expr,
    get,
    isnull,
    lit,
    nanvl,
    pmod,
    rint,
    when,
    xxhash64,
)

# Defaults used to impute missing values in a reading.
DEFAULTS = {
    "aqi": 50,
    "pm25": 12.0,
    "pm10": 25.0,
    "o3": 30.0,
    "no2": 15.0,
    "so2": 5.0,
    "co": 0.5,
    "temperature": 28.0,
    "humidity": 65.0,
    "pressure": 1013.0,
    "wind_speed": 8.0,
}

# Inclusive valid ranges, in °C and %. Values outside them are treated as sensor faults.
PLAUSIBLE_RANGES = {"temperature": (5, 50), "humidity": (5, 100)}

SEED = 42


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above all numbers and propagates it in sums."""
    return nanvl(value, lit(None))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a value based on its decimal representation, with ties to even."""
    # Most values already have few decimals and can skip the expensive decimal conversion.
    scale_factor = 10.0**decimals
    return when(rint(value * scale_factor) / scale_factor == value, value).otherwise(
        bround(value, decimals)
    )


def round_to_stored_precision(name: str, value: Column) -> Column:
    """Round to feature store precision: AQI to an integer, CO to two decimals, others to one."""
    if name == "aqi":
        return rint(value).try_cast("int")
    return round_half_even(value, 2 if name == "co" else 1)


def plausible_or_default(name: str, value: Column) -> Column:
    """Replace a null or out-of-range temperature or humidity with its default."""
    return when(value.between(*PLAUSIBLE_RANGES[name]), value).otherwise(DEFAULTS[name])


def null_column_names(columns: Sequence[str]) -> Column:
    """Return an array with the names of the ``columns`` that are null in each row."""
    return array_compact(array(*(when(isnull(name), name) for name in columns)))


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all ``columns`` are non-null."""
    return expr(" and ".join(f"`{name}` is not null" for name in columns))


def count_true(conditions: Sequence[Column]) -> Column:
    """Count the conditions that are true in each row. Conditions must be non-null."""
    return sum(condition.cast("int") for condition in conditions)


def lookup_by_index(values: Sequence[str], index: Column) -> Column:
    """Return the element of ``values`` at the zero-based ``index``, or null if out of bounds."""
    return get(lit(list(values)), index)


def deterministic_random(salt: str, *key_cols: Column | str) -> Column:
    """Hash the row key to a uniform value in [0, 1), independent of partitioning and retries."""
    num_buckets = 1 << 53
    return pmod(xxhash64(lit(SEED), lit(salt), *key_cols), lit(num_buckets)) / float(
        num_buckets
    )

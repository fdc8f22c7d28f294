"""Aggregates that are exact on constant data, where merging partial sums adds rounding error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)


def has_multiple_values(value: Column | str) -> Column:
    """Return whether the group has at least two distinct values, or null if all are null."""
    return F.min(value) < F.max(value)


def sample_deviation(value: Column | str) -> Column:
    """Return the sample standard deviation: null for under two values, exactly 0 if constant."""
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def correlation(x_col: str, y_col: str) -> Column:
    """Return a struct of ``pair_count`` and Pearson ``correlation`` over non-null pairs.

    The correlation is null if either column is constant.
    """
    x = when(isnotnull(y_col), col(x_col))
    y = when(isnotnull(x_col), col(y_col))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return struct(
        count(x).alias("pair_count"),
        when(has_multiple_values(x) & has_multiple_values(y), pearson).alias(
            "correlation"
        ),
    )


def regression_metrics(
    actual: Column, predicted: Column, prefix: str = ""
) -> list[Column]:
    """Return ``rmse``, ``mae`` and ``r2`` over non-null actuals; r2 is null if they're constant."""
    error = predicted.cast("double") - actual
    mse = avg(error * error)
    r2 = 1 - try_divide(mse, var_pop(actual))
    return [
        sqrt(mse).alias(f"{prefix}rmse"),
        avg(F.abs(error)).alias(f"{prefix}mae"),
        when(has_multiple_values(actual), r2).alias(f"{prefix}r2"),
    ]

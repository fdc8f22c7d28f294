"""Helpers for selecting the top rows per group and unpivoting columns into rows."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, numbered from 1 in ``rank_no``.

    For ``n`` up to 1000 Spark also applies the limit map-side, so each task shuffles at most
    ``n`` rows per group, however large the group is.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row of each group by ``order``, limited map-side like ``top_n_per_group``."""
    return top_n_per_group(df, keys, order, 1).drop("rank_no")


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression that expands each input row into ``rows``.

    Each of ``rows`` maps output column names to columns or literals.
    """
    return inline(
        array(*(struct(*(lit(row[name]).alias(name) for name in row)) for row in rows))
    )


def melt(
    df: DataFrame, id_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric ``value_columns`` into rows of ``id_columns``, ``column_no`` and double ``value``."""
    values = array(*value_columns).cast("array<double>")
    return df.select(*id_columns, posexplode(values).alias("column_no", "value"))


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Fill nulls like ``fillna``, but skip its NaN checks, which double the generated code for wide rows."""
    return df.withColumns(
        {name: coalesce(name, lit(fill_values[name])) for name in fill_values}
    )

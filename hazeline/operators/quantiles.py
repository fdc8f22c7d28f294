"""Exact quantiles that scale to any number of rows.

Quantile p of n sorted values is at position p * (n - 1), interpolated linearly. Spark's
``percentile`` gives the same result but collects a group's distinct values in one task, so it is
only used for small groups.
"""

from collections.abc import Mapping, Sequence
from math import ceil, floor, inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    isnotnull,
    lit,
    percentile,
    posexplode,
    signum,
    when,
)

from hazeline.operators.ordered import OrderedGroups, split_by_group_size
from hazeline.operators.partitions import repartition_by_keys
from hazeline.operators.reshape import melt
from hazeline.storage.scratch import stage

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
MEDIAN = {"median": 0.5}

# The first pass over a column uses COARSE_BUCKETS on each side of 0, half of them for magnitudes
# below TYPICAL_SIZE. Later passes split each selected bucket into FINE_BUCKETS. These counts
# bound the number of rows collected to the driver.
COARSE_BUCKETS, TYPICAL_SIZE = 1 << 9, 100.0
FINE_BUCKETS = 1 << 14


def compute_station_quantiles(
    readings: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per ``station_id`` and ``column_no`` with values, and one column per quantile.

    For stations with many rows, equal values are counted map-side and the counts ranked in blocks.
    """
    small_groups, large_groups = split_by_group_size(readings, ["station_id"])
    small_group_quantiles = _compute_small_group_quantiles(
        small_groups, columns, probabilities
    )
    if large_groups is None:
        return small_group_quantiles
    melted_df = melt(large_groups, ["station_id"], columns)
    return small_group_quantiles.unionByName(
        compute_quantiles_by_rank(melted_df, ["station_id", "column_no"], probabilities)
    )


def compute_quantiles_by_rank(
    melted_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute per-group quantiles of the non-null ``value`` without loading a group into one task."""

    def value_at(position: Column) -> Column:
        return F.max(when(col("rows_before") <= position, col("value")))

    def quantile(probability: float) -> Column:
        position = (col("rows_in_group") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    value_counts = stage(
        melted_df.filter(isnotnull("value")).groupBy(*keys, "value").count()
    )
    return (
        OrderedGroups(value_counts, keys, ["value"])
        .positions(weight=col("count"))
        .groupBy(*keys, "rows_in_group")
        .agg(
            *(
                quantile(probability).alias(name)
                for name, probability in probabilities.items()
            )
        )
        .drop("rows_in_group")
    )


class QuantileSummary(NamedTuple):
    """A column's value count and its quantiles, keyed by name."""

    value_count: int
    quantiles: dict[str, float]


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float = 0.0,
) -> dict[str, QuantileSummary]:
    """Compute the quantiles of each column's finite values, omitting columns that have none.

    The first pass builds a histogram. Further passes, rarely more than two, subdivide only the
    buckets that contain a target position, until each holds one distinct value or at most the
    fraction ``rank_error`` of its column's values. The data is never sorted, and the minimum and
    maximum are always exact.
    """
    buckets, converged_buckets = _compute_coarse_buckets(df, columns), []
    value_counts = {bucket.column: bucket.places.stop for bucket in buckets}

    def contains_target(bucket: _Bucket) -> bool:
        positions = (
            (value_counts[bucket.column] - 1) * p for p in probabilities.values()
        )
        return any(
            floor(pos) in bucket.places or ceil(pos) in bucket.places
            for pos in positions
        )

    def has_converged(bucket: _Bucket) -> bool:
        return (
            bucket.low == bucket.high
            or len(bucket.places) <= rank_error * value_counts[bucket.column]
        )

    def value_at(name: str, position: int) -> float:
        bucket = next(
            b for b in converged_buckets if b.column == name and position in b.places
        )
        return bucket.high if position == bucket.places[-1] else bucket.low

    def quantile(name: str, probability: float) -> float:
        position = (value_counts[name] - 1) * probability
        lower = value_at(name, floor(position))
        upper = value_at(name, ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    while target_buckets := list(filter(contains_target, buckets)):
        converged_buckets += filter(has_converged, target_buckets)
        buckets = _refine_buckets(
            df, [bucket for bucket in target_buckets if not has_converged(bucket)]
        )
    return {
        name: QuantileSummary(
            count, {label: quantile(name, p) for label, p in probabilities.items()}
        )
        for name, count in value_counts.items()
    }


def compute_column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute each column's median over all rows, omitting columns that have no values."""
    summaries = compute_column_quantiles(df, columns, MEDIAN)
    return {name: summary.quantiles["median"] for name, summary in summaries.items()}


def _compute_small_group_quantiles(
    small_groups: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    percentile_aggs = [
        percentile(name, list(probabilities.values())) for name in columns
    ]
    # Repartition first: the raw rows are smaller to shuffle than their partial aggregates.
    return (
        repartition_by_keys(small_groups, ["station_id"])
        .groupBy("station_id")
        .agg(posexplode(array(*percentile_aggs)).alias("column_no", "found"))
        .filter(isnotnull("found"))
        .withColumns({name: get("found", i) for i, name in enumerate(probabilities)})
        .drop("found")
    )


class _Bucket(NamedTuple):
    """A histogram bucket: a column's values from ``low`` to ``high`` and their sorted positions."""

    column: str
    places: range
    low: float
    high: float


def _compute_coarse_buckets(df: DataFrame, columns: Sequence[str]) -> list[_Bucket]:
    normalized = signum("value") * (1 - TYPICAL_SIZE / (F.abs("value") + TYPICAL_SIZE))
    column_offsets = [(name, 0) for name in columns]
    return _collect_buckets(
        melt(df, [], columns), normalized * COARSE_BUCKETS, column_offsets
    )


def _refine_buckets(df: DataFrame, buckets: Sequence[_Bucket]) -> list[_Bucket]:
    if not buckets:
        return []
    low, high = (
        get(lit(bounds), "column_no")
        for bounds in (
            [bucket.low for bucket in buckets],
            [bucket.high for bucket in buckets],
        )
    )
    value = col("value")
    in_range_df = melt(df, [], [bucket.column for bucket in buckets]).filter(
        value.between(low, high)
    )
    column_offsets = [(bucket.column, bucket.places.start) for bucket in buckets]
    return _collect_buckets(
        in_range_df, (value - low) / (high - low) * FINE_BUCKETS, column_offsets
    )


def _collect_buckets(
    melted_df: DataFrame, bucket_expr: Column, column_offsets: Sequence[tuple[str, int]]
) -> list[_Bucket]:
    """Collect histogram buckets in ascending order, given each column's name and start position."""
    histogram = (
        melted_df.filter(F.abs("value") < inf)
        .groupBy("column_no", F.floor(bucket_expr))
        .agg(F.count("*"), F.min("value"), F.max("value"))
    )
    names, offsets = map(list, zip(*column_offsets))
    buckets = []
    for column_no, _, count, low, high in sorted(histogram.collect()):
        buckets.append(
            _Bucket(
                names[column_no],
                range(offsets[column_no], offsets[column_no] + count),
                low,
                high,
            )
        )
        offsets[column_no] += count
    return buckets

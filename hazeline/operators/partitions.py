"""Repartitioning that scales the partition count with the row count to bound per-task memory."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

# Input up to this size fits in one task however it is partitioned, so the row count is skipped.
SMALL_INPUT_BYTES = 32 << 20
TASK_ROWS = 200_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, which is based on compressed file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_large(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition large input with many small groups by ``keys``, about ``TASK_ROWS`` rows per task.

    A subsequent aggregation or window on ``keys`` needs no additional shuffle. When most keys have
    one row, map-side aggregation would save nothing and hold a whole file split in memory.
    Large input triggers an eager count.
    """
    if df.isStreaming or estimate_size_bytes(df) <= SMALL_INPUT_BYTES:
        return df
    num_partitions = ceil(df.count() / TASK_ROWS)
    if num_partitions <= 1:
        return df
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``repartition_if_large``, but also repartition small input by ``keys``."""
    partitioned_df = repartition_if_large(df, keys)
    return df.repartition(*keys) if partitioned_df is df else partitioned_df

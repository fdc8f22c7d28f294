"""Helpers for running NumPy code over the batches, groups or all rows of a DataFrame."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.llm.arrays import split_into_chunks, run_offsets
from hazeline.llm.texts import to_record_batch

GROUP_BYTES = 2 << 20
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(GROUP_BYTES),
}

Batches = Iterator[pa.RecordBatch]


class _PickleByValue:
    """Serializes a value and its class definitions with cloudpickle; unpickles to that value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size to workers that may not have this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Parquet and Arrow batch sizes to a few documents per batch.

    By default Spark reads 4,096 rows and sends up to 64 MB at once, and each task holds copies
    on-heap, off-heap and in its Python worker. Sizes already set on the session are not overridden.
    """
    unset_keys = [key for key in SMALL_BATCH_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, SMALL_BATCH_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield column lists matching ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        return (to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(map_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Sequence]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with batches of complete groups, each sorted by ``order``, and their offsets.

    Unlike ``applyInArrow``, this has no per-group overhead, which matters with billions of small
    groups. Keys must be non-null, and the caller is responsible for bounding group size.
    """

    def apply_to_groups(batches: Batches) -> Iterator[Sequence]:
        for batch, offsets in _iter_complete_groups(batches, keys):
            chunk_rows = max(1, GROUP_BYTES * batch.num_rows // batch.nbytes)
            for first, last in split_into_chunks(offsets, chunk_rows):
                start, stop = offsets[first], offsets[last]
                yield from func(batch[start:stop], offsets[first : last + 1] - start)

    grouped = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return map_batches(grouped, apply_to_groups, schema)


def _iter_complete_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        offsets = run_offsets(*(batch[key].to_numpy() for key in keys))
        yield batch, offsets[:-1]
        pending_group = batch.slice(offsets[-2])
    if pending_group is not None:
        yield pending_group, np.array([0, pending_group.num_rows])


def sum_over_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``func`` to every batch of ``df`` and sum the resulting arrays of ``shape``.

    Partial sums are computed per partition and combined in a shuffle, so the driver collects only
    one array.
    """

    def sum_partition(batches: Batches) -> Iterator[Sequence]:
        total = sum(map(func, batches), np.zeros(shape)).ravel()
        nonzero_idx = np.flatnonzero(total)
        yield nonzero_idx, total[nonzero_idx]

    partial_sums = map_batches(df, sum_partition, "cell int, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total

"""SparkSession configuration and helpers."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6

# These settings do not affect query results.
SPARK_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins keyed on station rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Air and weather history are already partitioned by request, so their join needs no shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # The JVM does not JIT-compile larger methods, which parsing a wide response can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Micro-batches and job steps reuse many generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run unattended, so the Spark UI is off by default.
    "spark.ui.enabled": "false",
}


def session_builder(name: str = "hazeline") -> SparkSession.Builder:
    """Return a builder with ``SPARK_DEFAULTS`` applied; other settings come from the cluster."""
    return SparkSession.builder.appName(name).config(map=SPARK_DEFAULTS)


def create_small_df(
    spark: SparkSession, schema: str | StructType, rows: Sequence[dict[str, Any]] = ()
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle task slots."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

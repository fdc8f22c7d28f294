"""Materialize intermediate results to truncate lineage and survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from hazeline.storage.scratch import create_scratch_dir, scratch_scope, stage

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files on completion rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files and read it back."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return stage(df)


def materialized(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-pass step to materialize its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = f"{create_scratch_dir(spark)}/rows"
        with scratch_scope():
            result = step(df, *args, **kwargs)
            with _enable_shuffle_cleanup(spark):
                result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper

"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hazeline.storage.files import TemporaryFolder

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hazeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the shared checkpoint directory and return its path."""
    scratch_dir = TemporaryFolder(spark, ensure_checkpoint_dir(spark))
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(scratch_dir.remove)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this block on exit; required for long-running streams."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table and read it back.

    Downstream reads benefit from column pruning, and joins are planned with accurate sizes.
    """
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` with a reliable checkpoint, keeping partitions and row order."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()

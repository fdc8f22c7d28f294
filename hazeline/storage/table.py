"""Append-only partitioned Parquet tables.

Each write goes to its own partition directory, ``edition=E/load_id=L``, so jobs can write
concurrently and an interrupted job cannot corrupt the table. ``spark.read.parquet`` on the table
root returns every row ever written. Upserts are merge-on-read: writers append, and readers select
the latest row per key. Overwriting a table creates a new edition (table version); a retention
policy may delete older editions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import StructType

from hazeline.operators.reshape import first_row_per_group
from hazeline.period import utc_now
from hazeline.session import create_small_df
from hazeline.storage.files import StoragePath
from hazeline.storage.scratch import stage

# Reduces all written rows, which include a ``load_id`` column, to the current rows.
ConflictResolver = Callable[[DataFrame], DataFrame]


def timed_id() -> str:
    """Return a unique ID that sorts chronologically."""
    return f"{utc_now():%Y%m%d_%H%M%S_%f}_{uuid4().hex[:6]}"


def keep_latest_by(*keys: str) -> ConflictResolver:
    """Return a resolver that deduplicates on ``keys``, keeping the row from the latest load."""
    return lambda df: first_row_per_group(df, keys, desc("load_id"))


@dataclass(frozen=True)
class Table:
    """A fixed-schema table. ``partitions`` maps extra partition columns to SQL expressions."""

    spark: SparkSession
    path: str
    schema: StructType
    partitions: Mapping[str, str] = field(default_factory=dict)
    resolve: ConflictResolver | None = None

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Return a snapshot of the current rows, optionally filtered by partition.

        Later writes do not affect the returned DataFrame.
        """
        df = self.written(partition_filter)
        return (self.resolve(df) if self.resolve else df).select(*self.schema.names)

    def written(self, partition_filter: Column | None = None) -> DataFrame:
        """Return all rows of the current edition, including superseded ones, with ``load_id``."""
        partition_ddl = ", ".join(
            f"{name} string" for name in ("load_id", *self.partitions)
        )
        schema = StructType([*self.schema, *StructType.fromDDL(partition_ddl)])
        if self.is_new():
            return create_small_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(self._edition())
        return df if partition_filter is None else df.filter(partition_filter)

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return not StoragePath(self.spark, self._edition()).exists()

    def partitions_of(self, rows: DataFrame) -> Column:
        """Build a partition filter that covers the partitions ``rows`` belong to."""
        condition = lit(True)
        for name, expression in self.partitions.items():
            values = rows.select(expr(expression).cast("string")).distinct().collect()
            condition &= col(name).isin([value for (value,) in values])
        return condition

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as a new load."""
        self._write(rows, f"{self._edition()}/load_id={timed_id()}")

    def append_new(
        self, rows: DataFrame, keys: Sequence[str], rising: str | None = None
    ) -> None:
        """Append only rows whose ``keys`` are not in the table yet, making the load idempotent.

        If ``rising`` names a column, a row is also appended when its value in that column exceeds
        every stored value for its key. Key comparison is null-safe, and rows with the same key must
        belong to the same partition.
        """
        if not self.is_new():
            rows = stage(rows.to(self.schema))
            existing_df = self.written(self.partitions_of(rows))
            join_conditions = [rows[key].eqNullSafe(existing_df[key]) for key in keys]
            if rising:
                join_conditions.append(rows[rising] <= existing_df[rising])
            # Force a sort-merge join: the stored keys need far more memory than Spark estimates
            # from the file sizes.
            rows = rows.join(existing_df.hint("merge"), join_conditions, "left_anti")
        self.append(rows)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with a new edition, visible once Spark writes ``_SUCCESS``."""
        edition_id = timed_id()
        self._write(rows, f"{self.path}/edition={edition_id}/load_id={edition_id}")

    def _edition(self) -> str:
        for name in reversed(StoragePath(self.spark, self.path).names()):
            first_load_path = (
                f"{self.path}/{name}/load_id={name.removeprefix('edition=')}"
            )
            if StoragePath(self.spark, f"{first_load_path}/_SUCCESS").exists():
                return f"{self.path}/{name}"
        return f"{self.path}/edition=0"

    def _write(self, rows: DataFrame, output_path: str) -> None:
        rows = rows.to(self.schema)
        if self.partitions:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            partition_cols = {name: expr(sql) for name, sql in self.partitions.items()}
            rows = rows.withColumns(partition_cols).hint("rebalance", *partition_cols)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.partitions).parquet(output_path)

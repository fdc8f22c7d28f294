"""Skew-tolerant window operations over ordered groups of any size.

A plain window sends a whole group to one task, and one station can hold a third of all readings.
This module samples the data to find large groups and the boundaries that split each into blocks of
similar size. Windows run per block, and the state a block needs from other blocks (trailing rows,
totals or last values) is computed first and passed to it. Sampling only affects load balancing:
results are exact for any sample, and without large groups the plan is a plain window.
"""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from hazeline.functions.values import SEED
from hazeline.operators.partitions import repartition_if_large
from hazeline.operators.reshape import top_n_per_group
from hazeline.storage.scratch import stage

BLOCK_ROWS_SETTING = "spark.hazeline.blockRows"
MIN_BLOCK_ROWS = 50_000
PREFERRED_BLOCK_ROWS = 1_000_000
BLOCKS_PER_PARTITION = 4
SAMPLES_PER_BLOCK = 64

# The block size grows to stay within this count, which bounds the sample and all broadcasts here.
MAX_BLOCKS = 100_000

# With up to this many large groups, their keys are pushed down as a filter so scans skip the rest.
MAX_PUSHDOWN_KEYS = 100


class OrderedGroups:
    """Window operations on ``df``, grouped by ``keys`` and sorted by ``order``.

    The order columns must be non-null and uniquely identify each row within its group.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order)
        self._columns = df.columns
        self._rows, self._block_keys = df, self._keys
        self._split_rows: DataFrame | None = None
        self._cut_large_groups(df)
        self._in_block = Window.partitionBy(*self._block_keys).orderBy(*order)
        self._across_blocks = Window.partitionBy(*keys).orderBy("block")

    def look_back(
        self, max_lag: int, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> DataFrame:
        """Add window columns that use the current row and at most ``max_lag`` preceding rows."""
        if max_lag > SAMPLES_PER_BLOCK:
            raise ValueError(
                f"a block is only sure to hold {SAMPLES_PER_BLOCK} rows, not {max_lag}"
            )
        window_columns = dict(build_columns(self._in_block))
        if self._split_rows is None:
            return self._rows.withColumns(window_columns)
        newest_first = [desc(name) for name in self._order]
        overlap_df = top_n_per_group(
            self._split_rows, self._block_keys, newest_first, max_lag
        ).withColumns({"block": col("block") + 1, "lent": lit(True)})
        return (
            self._rows.unionByName(overlap_df, allowMissingColumns=True)
            .withColumns(window_columns)
            .filter(isnull("lent"))
            .select(*self._columns, *window_columns)
        )

    def blocks(self) -> GroupedData:
        """Group rows by block. Only this method allows ties in the order; tied rows share a block."""
        return self._rows.groupBy(*self._block_keys)

    def new_highs(self, column: str) -> DataFrame:
        """Return the rows where ``column`` exceeds every earlier value in the group."""
        df = self._rows.withColumn(
            "high", F.max(column).over(_preceding_window(self._in_block))
        )
        if self._split_rows is not None:
            block_max_df = self._split_rows.groupBy(*self._block_keys).agg(
                F.max(column).alias("top")
            )
            prior_max_df = block_max_df.withColumn(
                "top", F.max("top").over(_preceding_window(self._across_blocks))
            )
            df = df.join(broadcast(prior_max_df), self._block_keys, "left")
            df = df.withColumn("high", greatest("high", "top"))
        return df.filter(isnull("high") | (col(column) > col("high"))).select(
            *self._columns
        )

    def positions(self, weight: Column | None = None) -> DataFrame:
        """Add ``rows_before`` and ``rows_in_group``, counting each row ``weight`` times."""
        weight = lit(1) if weight is None else weight
        positions_df = repartition_if_large(self._rows, self._block_keys).withColumns(
            {
                "rows_before": F.sum(weight).over(_cumulative_window(self._in_block))
                - weight,
                "rows_in_group": F.sum(weight).over(_unbounded_window(self._in_block)),
            }
        )
        if self._split_rows is None:
            return positions_df
        block_sizes_df = self._split_rows.groupBy(*self._block_keys).agg(
            F.sum(weight).alias("size")
        )
        offsets_df = block_sizes_df.select(
            *self._block_keys,
            (
                F.sum("size").over(_cumulative_window(self._across_blocks))
                - col("size")
            ).alias("offset"),
            F.sum("size").over(_unbounded_window(self._across_blocks)).alias("total"),
        )
        return positions_df.join(
            broadcast(offsets_df), self._block_keys, "left"
        ).select(
            *self._columns,
            (col("rows_before") + zeroifnull("offset")).alias("rows_before"),
            coalesce("total", "rows_in_group").alias("rows_in_group"),
        )

    def fill(self, columns: Sequence[str]) -> DataFrame:
        """Forward-fill nulls within each group, then backward-fill any leading nulls."""
        if self._split_rows is None:
            return self._rows.withColumns(
                {c: forward_backward_fill(c, self._in_block) for c in columns}
            )
        sort_key = struct(*self._order)
        edge_values_df = self._split_rows.groupBy(*self._block_keys).agg(
            *(
                agg_func(name, when(isnotnull(name), sort_key)).alias(f"{edge}_{name}")
                for name in columns
                for edge, agg_func in (("first", min_by), ("last", max_by))
            )
        )
        carryover_df = edge_values_df.select(
            *self._block_keys,
            *(
                coalesce(
                    last(f"last_{name}", ignorenulls=True).over(
                        _preceding_window(self._across_blocks)
                    ),
                    first(f"first_{name}", ignorenulls=True).over(
                        _unbounded_window(self._across_blocks)
                    ),
                ).alias(f"carried_{name}")
                for name in columns
            ),
        )
        block_fills, final_fills = {}, {}
        for name in columns:
            block_fills[name], block_fills[f"later_{name}"] = _fill_candidates(
                name, self._in_block
            )
            final_fills[name] = coalesce(name, f"carried_{name}", f"later_{name}")
        return (
            self._rows.withColumns(block_fills)
            .join(broadcast(carryover_df), self._block_keys, "left")
            .withColumns(final_fills)
            .select(*self._columns)
        )

    def _cut_large_groups(self, df: DataFrame) -> None:
        total_rows = df.count()
        block_size = compute_block_size(df, total_rows)
        if total_rows <= block_size:
            return
        sampled_df = self._sample_cuts(df, min(1.0, SAMPLES_PER_BLOCK / block_size))
        # Collect the boundaries so that every branch of a plan and every retry uses the same ones.
        boundaries = sampled_df.toArrow()
        if boundaries.num_rows == 0:
            return
        boundaries_df = broadcast(
            df.sparkSession.createDataFrame(boundaries, sampled_df.schema)
        )
        large_groups_df = df
        pushdown_keys = boundaries[self._keys[0]].unique()
        if len(pushdown_keys) <= MAX_PUSHDOWN_KEYS:
            large_groups_df = df.filter(
                col(self._keys[0]).isin(pushdown_keys.to_pylist())
            )
        self._rows = self._number_blocks(
            df.join(boundaries_df, self._keys, "left"), boundaries
        )
        self._split_rows = self._number_blocks(
            large_groups_df.join(boundaries_df, self._keys), boundaries
        )
        self._block_keys = [*self._keys, "block"]

    def _sample_cuts(self, df: DataFrame, fraction: float) -> DataFrame:
        """Sample ``df`` to find the sorted upper boundaries of each large group's blocks."""
        sample_no = row_number().over(
            Window.partitionBy(*self._keys).orderBy(*self._order)
        )
        return (
            df.select(*self._keys, *self._order)
            .sample(fraction, SEED)
            .withColumn("ends_block", sample_no % SAMPLES_PER_BLOCK == 0)
            .filter("ends_block")
            .groupBy(*self._keys)
            .agg(sort_array(collect_list(struct(*self._order))).alias("cuts"))
        )

    def _number_blocks(self, df: DataFrame, boundaries: pa.Table) -> DataFrame:
        """Assign block numbers by binary search over the boundaries, one projection per step."""
        max_boundary_count = pc.max(pc.list_value_length(boundaries["cuts"])).as_py()
        block = col("block")
        sort_key = struct(*self._order)
        df = df.withColumn("block", lit(0))
        for bit in reversed(range(max_boundary_count.bit_length())):
            candidate = block + (1 << bit)
            is_past_boundary = try_element_at("cuts", candidate) < sort_key
            df = df.withColumn(
                "block", when(is_past_boundary, candidate).otherwise(block)
            )
        # Catalyst traces a join key's lineage through projections, and each of these steps triples
        # the cost. The explode generator acts as a barrier that stops the trace.
        return df.drop("cuts").withColumn("block", explode(array(block)))


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit the minimum block size and larger groups (or ``None``)."""
    max_group_size = int(
        df.sparkSession.conf.get(BLOCK_ROWS_SETTING, None) or MIN_BLOCK_ROWS
    )
    large_keys_df = stage(
        df.groupBy(*keys).count().filter(col("count") > max_group_size)
    )
    if large_keys_df.isEmpty():
        return df, None
    return tuple(
        df.join(large_keys_df, list(keys), how).select(*df.columns)
        for how in ("left_anti", "left_semi")
    )


def forward_backward_fill(column: str, window: WindowSpec) -> Column:
    """Forward-fill ``column`` over ``window``, then backward-fill any leading nulls."""
    return coalesce(*_fill_candidates(column, window))


def _fill_candidates(column: str, window: WindowSpec) -> tuple[Column, Column]:
    # With no earlier value, the next non-null value is also the first in the partition. Using that
    # avoids a forward-looking window frame, which has quadratic cost.
    return (
        last(column, ignorenulls=True).over(_cumulative_window(window)),
        first(column, ignorenulls=True).over(_unbounded_window(window)),
    )


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def compute_block_size(df: DataFrame, total_rows: int) -> int:
    """Return a block size that balances tasks and fits ``total_rows`` in ``MAX_BLOCKS`` blocks."""
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    balanced_size = min(
        total_rows // (BLOCKS_PER_PARTITION * num_partitions), PREFERRED_BLOCK_ROWS
    )
    target_size = int(
        conf.get(BLOCK_ROWS_SETTING, None) or max(balanced_size, MIN_BLOCK_ROWS)
    )
    return max(target_size, total_rows // MAX_BLOCKS)

"""Skew-resistant joins and pairwise comparisons for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from hazeline.llm.staging import materialize

BROADCAST_ROWS_SETTING = "spark.hazeline.broadcastRows"
BROADCAST_ROWS = 200_000
MIN_SALTED_ROWS = 100

TILE_KEY = ("low_block", "high_block")


def fits_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows are within the session's broadcast row limit."""
    return row_count <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``row_count`` is within the limit. Assumes narrow rows."""
    return broadcast(df) if fits_broadcast(df, row_count) else df


def skew_join(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups``, a materialized table of one narrow row per key with its ``size``.

    A key is hot if it exceeds a quarter of the average partition size. If any key is hot,
    ``groups`` is broadcast when small enough; otherwise the hot keys are salted. There are at most
    four hot keys per shuffle partition.
    """
    keys = list(keys)
    size_aggs = (zeroifnull(agg_fn("size")) for agg_fn in (count, F.sum, F.max))
    num_groups, total_size, max_size = groups.agg(*size_aggs).first()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_threshold = max(MIN_SALTED_ROWS, total_size // (4 * num_partitions) + 1)
    if max_size <= hot_threshold:
        return df.join(groups, keys, how)
    if fits_broadcast(groups, num_groups):
        return df.join(broadcast(groups), keys, how)
    hot_keys = groups.filter(col("size") > hot_threshold)
    hot_keys = broadcast(
        hot_keys.select(*keys, ceil(col("size") / hot_threshold).alias("salts"))
    )
    num_salts = coalesce("salts", lit(1))
    salt = pmod(xxhash64(*df.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = df.join(hot_keys, keys, "left").select(*df.columns, salt.alias("salt"))
    replicated = groups.join(hot_keys, keys, "left").select(
        *groups.columns, all_salts.alias("salt")
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def assign_tiles(
    members: DataFrame, keys: Sequence[str], id_col: str, block_weight: int
) -> DataFrame:
    """Assign each bucket's members to tiles of bounded weight for pairwise comparison.

    ``members`` has the bucket ``keys``, a ``weight`` and a nullable ``family``. Rows in the same
    family don't need to be compared. A bucket that exceeds ``block_weight`` is split into blocks,
    and a tile pairs a block with another block or with itself. The largest family gets dedicated
    blocks that are never paired with each other, so a bucket of known duplicates has linear cost.

    Adds ``block`` and the ``TILE_KEY`` columns. Members of different families are paired exactly
    once: either within a single-block tile, or across the two blocks of a tile.
    """
    families = members.groupBy(*keys, "family").agg(
        count("*").alias("size"), F.sum("weight").alias("weight")
    )
    family_weight = when(col("family").isNotNull(), col("weight")).otherwise(0)
    bucket_stats = families.groupBy(*keys).agg(
        F.sum("size").alias("size"),
        F.sum("weight").alias("total"),
        max_by("family", family_weight).alias("main_family"),
        ceil(F.max(family_weight) / block_weight).alias("main_blocks"),
        ceil((F.sum("weight") - F.max(family_weight)) / block_weight).alias(
            "mixed_blocks"
        ),
    )
    oversized_buckets = materialize(
        bucket_stats.filter(col("total") > block_weight).drop("total")
    )

    n_mixed = coalesce("mixed_blocks", lit(1))
    n_main = coalesce("main_blocks", lit(0))
    in_main_family = col("family") == col("main_family")
    id_hash = xxhash64(id_col)
    assigned = skew_join(members, oversized_buckets, keys, "left").select(
        *members.columns,
        when(in_main_family, n_mixed + pmod(id_hash, n_main))
        .otherwise(pmod(id_hash, n_mixed))
        .alias("block"),
        when(in_main_family, n_mixed).otherwise(n_mixed + n_main).alias("meetings"),
    )
    other_block = explode(sequence(lit(0), col("meetings") - 1)).alias("other")
    return (
        assigned.filter(col("meetings") > 0)
        .select("*", other_block)
        .select(
            *members.drop("weight").columns,
            "block",
            least("block", "other").alias(TILE_KEY[0]),
            greatest("block", "other").alias(TILE_KEY[1]),
        )
    )

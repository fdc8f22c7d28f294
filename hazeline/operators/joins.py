"""Joins against lookup tables that grow with the network.

The input may be skewed: a single station can account for a third of all rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hazeline.operators.ordered import compute_block_size
from hazeline.operators.partitions import estimate_size_bytes, repartition_if_large
from hazeline.storage.scratch import stage


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join ``df`` with ``lookup_df``, which has one row per key, salting any skewed keys.

    A broadcastable lookup table needs no salting. Otherwise a count per key finds the keys with
    more than one block of rows, of which there are fewer than ``MAX_BLOCKS``. Their rows are salted
    with a hash of the ``salt_by`` column, and the lookup row is replicated for each salt value.
    """
    keys = list(keys)
    if _is_broadcastable(lookup_df):
        return df.join(lookup_df, keys, "left")
    key_counts_df = stage(df.groupBy(*keys).count())
    block_size = compute_block_size(
        df, key_counts_df.agg(F.sum("count")).first()[0] or 0
    )
    skewed_keys_df = key_counts_df.filter(col("count") > block_size)
    if skewed_keys_df.isEmpty():
        return df.join(lookup_df, keys, "left")
    skewed_keys_df = broadcast(
        skewed_keys_df.select(*keys, ceil(col("count") / block_size).alias("shares"))
    )
    num_salts = coalesce("shares", lit(1))
    row_salt = pmod(xxhash64(salt_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted_df, replicated_df = (
        side_df.join(skewed_keys_df, keys, "left").select(
            *side_df.columns, salt.alias("share")
        )
        for side_df, salt in ((df, row_salt), (lookup_df, all_salts))
    )
    return salted_df.join(replicated_df, [*keys, "share"], "left").drop("share")


def join_with_bounded_partitions(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` with ``lookup_df`` in bounded-size partitions, assuming no skewed keys."""
    partitioned_df = (
        df if _is_broadcastable(lookup_df) else repartition_if_large(df, keys)
    )
    return partitioned_df.join(lookup_df, list(keys), "left")


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()

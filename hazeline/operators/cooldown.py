"""Per-key event throttling: each event that fires suppresses its key for a cooldown period.

Each firing depends on the previous one, so normal-sized keys are scanned sequentially.

Skewed keys are instead partitioned into buckets by phase: the event time modulo the cooldown. A
cooldown ends at the phase at which it began, so the next firing is either in the same bucket, one
period later, or is the first event of some bucket in some period. Each bucket can therefore
independently precompute the chain of firings that would follow from each of its first events. The
sequential scan then only has to choose among those chains, one per bucket and period.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, row_number, window

from hazeline.operators.ordered import OrderedGroups, split_by_group_size
from hazeline.storage.scratch import stage

_MICROSECOND = timedelta(microseconds=1)
_SCAN_COLUMNS = ("opens", "ts", "until")


def apply_cooldown(
    events_df: DataFrame, keys: Sequence[str], order: Sequence[str], cooldown: timedelta
) -> DataFrame:
    """Return the events that fire when each key's events are processed in ``order``.

    The first event always fires. A later one fires if its ``ts`` is more than ``cooldown`` after
    that of the last fired event. ``order`` can be event time or any other, such as arrival order.
    """
    normal_df, skewed_df = split_by_group_size(events_df, keys)
    fired_df = _scan_with_cooldown(normal_df, keys, order, col("ts") + cooldown)
    if skewed_df is None:
        return fired_df
    # Only events that set a new running maximum of ts can fire, and those are in event-time order.
    monotonic_df = stage(OrderedGroups(skewed_df, keys, order).new_highs("ts"))
    chains_df = stage(
        _build_event_chains(monotonic_df.select(*keys, "ts"), keys, cooldown)
    )
    fired_chains_df = _scan_with_cooldown(
        chains_df.drop("chain"), keys, ["ts"], col("last_ts") + cooldown
    )
    join_keys = [*keys, "ts"]
    fired_times_df = chains_df.join(fired_chains_df, join_keys, "left_semi").withColumn(
        "ts", explode("chain")
    )
    return fired_df.unionByName(
        monotonic_df.join(fired_times_df, join_keys, "left_semi")
    )


def _scan_with_cooldown(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cooldown_end: Column
) -> DataFrame:
    """Return the rows that fire, where each fired row suppresses its key until ``cooldown_end``."""
    is_first_in_key = row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    columns = df.columns

    def filter_fired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suppressed_until = None
        for batch in batches:
            is_first, ts, end_ts = (
                batch[name].cast(pa.int64()).to_numpy() for name in _SCAN_COLUMNS
            )
            fired_mask = np.zeros(len(batch), bool)
            for start, stop in pairwise(
                [0, *(np.flatnonzero(is_first[1:]) + 1), len(batch)]
            ):
                # The next row to fire is the first whose running maximum exceeds the cooldown end.
                running_max = np.maximum.accumulate(ts[start:stop])
                idx = start + (
                    0
                    if is_first[start]
                    else running_max.searchsorted(suppressed_until, "right")
                )
                while idx < stop:
                    fired_mask[idx], suppressed_until = True, end_ts[idx]
                    idx = start + running_max.searchsorted(suppressed_until, "right")
            yield batch.select(columns).filter(fired_mask)

    return (
        df.withColumns({"opens": is_first_in_key, "until": cooldown_end})
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(filter_fired, df.schema)
    )


def _build_event_chains(
    events_df: DataFrame, keys: Sequence[str], cooldown: timedelta
) -> DataFrame:
    """Return the first event of each phase bucket and period with its ``chain`` of firings.

    A chain stays within its bucket and ends at ``last_ts``.
    """
    period_us = cooldown // _MICROSECOND
    phase = col("ts") - window("ts", f"{period_us} microseconds").start
    schema = events_df.withColumns({"last_ts": col("ts"), "chain": array("ts")}).schema

    def build_bucket_chains(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("ts").select([*keys, "ts"])
        timestamps = bucket["ts"].cast(pa.int64()).to_numpy()
        ts_type = bucket["ts"].type
        periods = timestamps // period_us
        next_indices = np.searchsorted(timestamps, timestamps + period_us, side="right")
        has_next = next_indices < np.searchsorted(periods, periods + 1, side="right")

        def build_chain(start: int) -> list[int]:
            indices = [start]
            while has_next[indices[-1]]:
                indices.append(next_indices[indices[-1]])
            return timestamps[indices].tolist()

        _, first_indices = np.unique(periods, return_index=True)
        chains = [build_chain(idx) for idx in first_indices]
        return (
            bucket.take(first_indices)
            .append_column(
                "last_ts", pa.array([chain[-1] for chain in chains], ts_type)
            )
            .append_column("chain", pa.array(chains, pa.list_(ts_type)))
        )

    buckets = OrderedGroups(
        events_df.withColumn("phase", phase), keys, ["phase"]
    ).blocks()
    return buckets.applyInArrow(build_bucket_chains, schema.toNullable())

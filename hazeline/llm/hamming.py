"""Hamming-distance self-join of signatures using multi-index hashing (Norouzi et al. 2012).

A signature is a string of one-byte symbols, split into chunks. If two signatures differ in fewer
than ``chunks * (chunk_errors + 1)`` symbols, then at least one chunk contains at most
``chunk_errors`` mismatches. One key is generated for each way of omitting that many symbols from a
chunk, so two signatures within the radius are guaranteed to share a key.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode

from hazeline.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    parent_indices,
    split_into_chunks,
)
from hazeline.llm.skew import TILE_KEY, skew_join, assign_tiles
from hazeline.llm.staging import materialize, materialized
from hazeline.llm.tasks import map_groups
from hazeline.llm.texts import Texts, with_text_columns

WORK_UNIT_KEY = ("key", *TILE_KEY)
PAIR_BATCH_SIZE = 1 << 16
# The low bits of a key store its probe index.
_PROBE_BITS = 12
_SIGNATURE_BYTES = 1 << 17


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing parameters: the chunk layout and the mismatches allowed per chunk."""

    chunks: int
    chunk_symbols: int = 6
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not 0 < len(self.probes()) <= 1 << _PROBE_BITS:
            raise ValueError(
                f"a signature must have between 1 and {1 << _PROBE_BITS} keys"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def probes(self) -> np.ndarray:
        """Return the symbol positions hashed into each key of a signature."""
        width = self.chunk_symbols
        chunks = (
            range(start, start + width) for start in range(0, self.symbols, width)
        )
        return np.array(
            [
                probe
                for chunk in chunks
                for probe in combinations(chunk, width - self.chunk_errors)
            ]
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a matrix of hash keys with one row per signature and one column per probe."""
        probes = self.probes()
        hashes = np.zeros((len(signatures), len(probes)), np.uint64)
        for positions in probes.T:
            hashes = (hashes + signatures[:, positions]) * GOLDEN_RATIO_64
        return (mix64(hashes).view(np.int64) << _PROBE_BITS) | np.arange(len(probes))


@materialized
def shared_keys(signed: DataFrame, index: HammingIndex) -> DataFrame:
    """Return ``key``, ``doc_id`` and bucket ``size`` for keys shared by multiple signatures."""

    def compute_keys(signatures: Texts) -> Sequence:
        keys = index.keys(signatures.data.reshape(len(signatures), index.symbols))
        return [pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1])]

    # Repartition first: each row explodes into about 100 keys, too many for input-sized partitions.
    repartitioned = signed.repartition(
        int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    with_keys = with_text_columns(
        repartitioned,
        col("signature"),
        compute_keys,
        "keys array<long>",
        _SIGNATURE_BYTES,
    )
    exploded = with_keys.select(explode("keys").alias("key"), "doc_id")
    bucket_sizes = exploded.groupBy("key").agg(count("*").alias("size"))
    return skew_join(
        exploded, materialize(bucket_sizes.filter(col("size") > 1)), ["key"]
    )


def find_candidate_pairs(
    bucketed: DataFrame, index: HammingIndex, block_weight: int, *, once: bool = True
) -> DataFrame:
    """Find pairs within the Hamming radius that share a bucket, grouped into bounded work units.

    ``bucketed`` must have ``key``, ``doc_id``, ``signature``, ``weight`` and ``family`` columns.
    Pairs in the same cluster (``family``) are skipped. Each document in a pair gets one row per
    ``WORK_UNIT_KEY``, and one of the two lists the other in ``partners``. If ``once`` is true, a
    pair is emitted only for the first index key that it shares.
    """
    return map_groups(
        assign_tiles(bucketed, ["key"], "doc_id", block_weight),
        WORK_UNIT_KEY,
        partial(_compare_signatures, index=index, once=once),
        "key long, low_block long, high_block long, doc_id long, partners array<long>",
        order=["block", "doc_id"],
    )


def _compare_signatures(
    rows: pa.RecordBatch, offsets: np.ndarray, index: HammingIndex, once: bool
) -> Iterator[Sequence]:
    key, doc_id, block, low_block, high_block = (
        rows[name].to_numpy() for name in ("key", "doc_id", "block", *TILE_KEY)
    )
    signatures = Texts.of(rows["signature"]).data.reshape(rows.num_rows, index.symbols)
    cluster_id = rows["family"].fill_null(rows["doc_id"]).to_numpy()
    probes = index.probes()
    probe_idx = key & ((1 << _PROBE_BITS) - 1)

    # Pair a row with all later rows in a one-block tile, or with the high block in a two-block tile.
    tile_idx = parent_indices(offsets)
    row_idx = np.arange(rows.num_rows)
    high_block_size = np.bincount(tile_idx, block == high_block).astype(np.int64)[
        tile_idx
    ]
    tile_end = offsets[tile_idx + 1]
    pair_counts = np.where(
        low_block == high_block,
        tile_end - row_idx - 1,
        high_block_size * (block == low_block),
    )
    pair_offsets = lengths_to_offsets(pair_counts)

    def find_matching_pairs(start: int, end: int) -> np.ndarray:
        left = np.repeat(row_idx[start:end], pair_counts[start:end])
        right = expand_ranges(
            (tile_end - pair_counts)[start:end], pair_counts[start:end]
        )
        pairs = np.stack([left, right])[:, cluster_id[left] != cluster_id[right]]
        symbol_matches = signatures[pairs[0]] == signatures[pairs[1]]
        in_radius = (
            index.symbols - symbol_matches.sum(axis=1, dtype=np.int16) <= index.radius
        )
        pairs = pairs[:, in_radius]
        symbol_matches = symbol_matches[in_radius]
        if once:
            return pairs[
                :,
                symbol_matches[:, probes].all(axis=2).argmax(axis=1)
                == probe_idx[pairs[0]],
            ]
        return pairs

    for start_tile, end_tile in split_into_chunks(
        pair_offsets[offsets], PAIR_BATCH_SIZE
    ):
        base, end = offsets[start_tile], offsets[end_tile]
        row_ranges = split_into_chunks(pair_offsets[base : end + 1], PAIR_BATCH_SIZE)
        left, right = np.hstack(
            [find_matching_pairs(base + low, base + high) for low, high in row_ranges]
        )
        matched_idx = np.union1d(left, right)
        partner_offsets = np.append(np.searchsorted(left, matched_idx), len(left))
        partners = pa.ListArray.from_arrays(partner_offsets, doc_id[right])
        yield *(
            column[matched_idx] for column in (key, low_block, high_block, doc_id)
        ), partners

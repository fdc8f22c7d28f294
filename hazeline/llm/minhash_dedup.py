"""Near-duplicate detection with b-bit MinHash (Li and König 2010) and a Hamming join.

Each distinct text gets a signature of 8-bit MinHash values. Every pair of signatures within the
index radius (see ``hamming``) is either verified on the full shingle sets or already known to be
connected: members of a hot bucket are first compared with one leader, and documents connected in
that pass aren't compared again. The cost of a large near-duplicate cluster is therefore linear in
its size.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    min_by,
    sha2,
    unhex,
    when,
    xxhash64,
)

from hazeline.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_ranges,
    segment_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
)
from hazeline.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
    with_connected_components,
)
from hazeline.llm.hamming import (
    WORK_UNIT_KEY,
    HammingIndex,
    find_candidate_pairs,
    shared_keys,
)
from hazeline.llm.repetition import mark_duplicates
from hazeline.llm.skew import broadcast_if_small, skew_join
from hazeline.llm.staging import materialize, materialized
from hazeline.llm.tasks import map_groups
from hazeline.llm.texts import Texts, with_text_columns
from hazeline.session import create_small_df

SYMBOL_BITS = 8
# Buckets with more documents than this are compared with a leader first.
HOT_BUCKET_SIZE = 32
# A document's weight grows by 1 per this many bytes, which bounds the text size of a work unit.
BYTES_PER_WEIGHT_UNIT = 4096

_LOWERCASE_TABLE = bytes(range(256)).lower()


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and the minimum Jaccard ``similarity`` for documents to match."""

    words: int = 5
    similarity: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must lie in (0, 1]"
            )

    def index(self, miss: float) -> HammingIndex:
        """Return the smallest index whose false negative rate is at most ``miss``."""
        mismatch_prob = (1 - self.similarity) * (1 - 2**-SYMBOL_BITS)
        # Use the longest chunks in which a matching pair averages little more than one mismatch.
        chunk_symbols = int(min(6, max(2, 1.25 // max(mismatch_prob, 0.01))))
        for num_chunks in count(1):
            index = HammingIndex(num_chunks, chunk_symbols)
            recall = sum(
                math.comb(index.symbols, mismatches)
                * mismatch_prob**mismatches
                * (1 - mismatch_prob) ** (index.symbols - mismatches)
                for mismatches in range(index.radius + 1)
            )
            if 1 - recall <= miss:
                return index

    def sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles as a ragged array."""
        words = Texts(texts.translated(_LOWERCASE_TABLE), texts.offsets).words()
        # Zero-pad each text so that one with too few words still produces a single shingle.
        padded_starts = words.offsets[:-1] + self.words * np.arange(len(texts))
        padded = np.zeros(len(words.starts) + self.words * len(texts), np.uint64)
        padded[expand_ranges(padded_starts, words.counts)] = words.hashes()
        rolling_hashes = padded
        for shift in range(1, self.words):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + padded[shift:]
        counts = np.maximum(words.counts - self.words + 1, words.counts > 0)
        shingles = mix64(rolling_hashes[expand_ranges(padded_starts, counts)])
        offsets = lengths_to_offsets(counts)
        is_first = ~mark_duplicates(
            shingles + parent_indices(offsets).astype(np.uint64) * GOLDEN_RATIO_64
        )
        return shingles[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return an 8-bit MinHash value for each shingle set and permutation."""
    values = shingles.astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    multipliers = (
        mix64(
            np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).astype(np.uint32)
        | 1
    )
    minima = np.zeros((len(offsets) - 1, num_permutations), np.uint64)
    starts = offsets[non_empty]
    for column, multiplier in enumerate(multipliers):
        minima[non_empty, column] = np.minimum.reduceat(values * multiplier, starts)
    return mix64(minima).astype(np.uint8)


@materialized
def near_duplicate_documents(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    *,
    miss: float = 1e-4,
    block_weight: int = 256,
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates under ``resemblance``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a
    single shingle. Pairs below the similarity threshold never match. A pair exactly at the threshold
    falls outside the signature radius with probability at most ``miss``, and more similar pairs do
    so far less often.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in the component) and ``kept`` (whether the row has that id); other columns are ignored. Null
    texts and texts without words never match. Rows with a null id never match and are kept. Rows
    that share an id are treated as one document with the matches of all their texts. Empty input
    returns an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    index = resemblance.index(miss)
    signatures = materialize(_compute_signatures(texts, resemblance, index))

    eligible = signatures.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    digest_groups = eligible.groupBy("digest").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("original")
    )
    with_original = skew_join(
        eligible, materialize(digest_groups.where(col("size") > 1)), ["digest"], "left"
    )
    originals = with_original.where(coalesce("original", "doc_id") == col("doc_id"))
    original_signatures = materialize(
        originals.select("doc_id", "signature", "weight").distinct()
    )
    bucket_members = shared_keys(original_signatures, index)
    # Shuffle all texts once to select the few that both verification passes need. Drop duplicate
    # rows here, as they would all land in the same work units.
    candidate_ids = bucket_members.select("doc_id").distinct().hint("merge")
    candidate_texts = materialize(
        texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    )

    def find_edges(buckets: DataFrame, once: bool) -> DataFrame:
        units = find_candidate_pairs(
            buckets.join(original_signatures, "doc_id"), index, block_weight, once=once
        )
        return _confirmed(candidate_texts, materialize(units), resemblance)

    hot_buckets = bucket_members.where(col("size") > HOT_BUCKET_SIZE)
    if hot_buckets.isEmpty():
        leader_components = create_small_df(
            docs.sparkSession, "doc_id long, family long"
        )
    else:
        leader_components = connected_components(
            find_edges(_regroup_by_leader(hot_buckets), once=False)
        )
        leader_components = leader_components.toDF("doc_id", "family")
    remaining_edges = find_edges(
        bucket_members.drop("size").join(leader_components, "doc_id", "left"), once=True
    )
    edges = (
        with_original.select("doc_id", "original")
        .union(leader_components)
        .union(remaining_edges)
    )
    return with_connected_components(
        signatures.select("doc_id", "n_shingles"), "doc_id", edges
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_documents`` keeps, without duplicate rows."""
    components = near_duplicate_documents(docs, resemblance)
    dropped_ids = components.where(~col("kept")).select("doc_id")
    deduplicated = docs.join(
        broadcast_if_small(dropped_ids, dropped_ids.count()), "doc_id", "left_anti"
    )
    duplicate_ids = (
        components.where("kept").groupBy("doc_id").count().where(col("count") > 1)
    )
    return (
        deduplicated
        if duplicate_ids.isEmpty()
        else deduplicated.dropDuplicates(["doc_id", "text"])
    )


def _compute_signatures(
    texts: DataFrame, resemblance: SimilarityConfig, index: HammingIndex
) -> DataFrame:
    def compute_columns(chunk: Texts) -> Sequence:
        shingles, offsets = resemblance.sets(chunk)
        signatures = Texts.packed(compute_minhashes(shingles, offsets, index.symbols))
        return np.diff(offsets), signatures, 1 + chunk.lengths // BYTES_PER_WEIGHT_UNIT

    schema = "n_shingles long, signature binary, weight long"
    with_signatures = with_text_columns(texts, col("text"), compute_columns, schema)
    return with_signatures.withColumn("digest", unhex(sha2("text", 256))).drop("text")


def _regroup_by_leader(hot_buckets: DataFrame) -> DataFrame:
    """Rekey hot buckets by leader, giving all other members of a bucket the same ``family``.

    The leader is the member with the minimum hash, so buckets of the same cluster tend to share one.
    """
    leaders = hot_buckets.groupBy("key").agg(
        F.count("*").alias("size"), min_by("doc_id", xxhash64("doc_id")).alias("leader")
    )
    with_leader = skew_join(hot_buckets.drop("size"), materialize(leaders), ["key"])
    buckets = with_leader.select(col("leader").alias("key"), "doc_id").distinct()
    family_id = when(col("doc_id") != col("key"), bitwise_not("key"))
    return materialize(buckets.withColumn("family", family_id))


def _confirmed(
    texts: DataFrame, units: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs on their full shingle sets and return edges spanning the matches.

    ``units`` must already be materialized.
    """
    threshold = Fraction(str(resemblance.similarity)).limit_denominator(10**6)

    def verify_pairs(
        rows: pa.RecordBatch, unit_offsets: np.ndarray
    ) -> Iterator[Sequence]:
        shingles, offsets = resemblance.sets(Texts.of(rows["text"]))
        codes = pd.factorize(shingles)[0]
        sizes = np.diff(offsets)
        doc_ids = rows["doc_id"].to_numpy()
        in_row_set = np.zeros(len(codes), bool)
        edges = [np.zeros((2, 0), np.int64)]
        for row, candidates in _iter_candidate_rows(rows, unit_offsets):
            row_codes = codes[offsets[row] : offsets[row + 1]]
            in_row_set[row_codes] = True
            is_shared = in_row_set[
                codes[expand_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_row_set[row_codes] = False
            intersection = segment_sums(
                is_shared, lengths_to_offsets(sizes[candidates])
            )
            union = sizes[row] + sizes[candidates] - intersection
            matches = candidates[
                (intersection * threshold.denominator >= threshold.numerator * union)
                & (union > 0)
            ]
            edges.append(doc_ids[np.stack([np.full_like(matches, row), matches])])
        yield compute_star_edges(*np.hstack(edges))

    # The spanning edges of a component depend on batch boundaries. Without materializing them, a
    # task retry could feed a later shuffle parts of two different edge sets and lose connectivity.
    return materialize(
        map_groups(
            texts.join(units, "doc_id"), WORK_UNIT_KEY, verify_pairs, EDGE_SCHEMA
        )
    )


def _iter_candidate_rows(
    rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each row with ``partners`` and their row indices in the same work unit."""
    unit_ids = parent_indices(offsets).tolist()
    rows_by_key = defaultdict(list)
    for row, key in enumerate(zip(unit_ids, rows["doc_id"].to_pylist())):
        rows_by_key[key].append(row)
    for row, partners in enumerate(rows["partners"].to_numpy(zero_copy_only=False)):
        if len(partners):
            unit_id = unit_ids[row]
            yield row, np.array(
                [
                    i
                    for doc_id in partners.tolist()
                    for i in rows_by_key[unit_id, doc_id]
                ]
            )

"""Exact substring deduplication using sparse suffix arrays.

Removes the same bytes as Lee et al. ("Deduplicating training data makes language models better",
2022) without building a suffix array of the whole corpus:

1. Each window of the minimum length selects a content-defined anchor (see ``anchors``).
2. Suffixes starting at anchors are bucketed by prefix. A singleton bucket cannot contain a
   duplicate, so the surrounding text is fetched only for anchors in the other buckets.
3. Each bucket is sorted twice using hash comparisons (see ``suffix_sort``), reading forward and
   backward from the anchors. Two windows with the same anchor offset are equal if and only if they
   fall in the same LCP (longest common prefix) interval of both suffix arrays.
4. A bucket too large for one task is split into sub-buckets. Each resolves its own duplicates and
   passes one copy of each distinct window to the next level, where longer anchors are used to
   compare windows across sub-buckets.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, when, xxhash64

from hazeline.llm.anchors import Anchors, Sampling, resolve_periodic_anchors
from hazeline.llm.arrays import lengths_to_offsets, split_into_chunks
from hazeline.llm.removal import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    with_doc_key,
    group_matches_by_doc,
    remove_ranges,
    flatten_matches,
)
from hazeline.llm.skew import broadcast_if_small, skew_join
from hazeline.llm.staging import materialize, materialized
from hazeline.llm.suffix_sort import Suffixes, sort_suffixes
from hazeline.llm.tasks import Batches, map_batches, map_groups, small_batches
from hazeline.llm.texts import CHUNK_BYTES, Texts, text_chunks
from hazeline.session import union_all

# Each row covers the windows starting from ``first`` to ``last``. A non-null key marks unresolved
# candidates; a null key marks confirmed duplicates to remove.
_WINDOW_SCHEMA = f"{DOC_KEY_SCHEMA}, key long, position int, first int, last int"
_CONTEXT_SCHEMA = f"{_WINDOW_SCHEMA}, part long, context binary"


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, *, bucket_rows: int = 1024
) -> DataFrame:
    """Remove every UTF-8 byte covered by a repeated substring of at least ``min_length`` bytes.

    All occurrences are removed, including the first, whether they are in different documents, in
    the same document or overlapping. Matches never cross document boundaries and are computed on
    the original input. The result is exact and independent of ``bucket_rows``, which sets how many
    suffixes are sorted together.

    Replaces ``text`` with ``removed`` (merged ``start`` and ``stop`` ranges), ``n_removed`` (their
    total bytes) and ``remaining``, which is binary because a range may split a multi-byte
    character. Null and empty texts are unchanged. Each row is a separate document regardless of
    its id, so duplicate rows match each other. Empty input yields empty output.
    """
    if min_length < 2 or bucket_rows < 2:
        raise ValueError("min_length and bucket_rows must be at least 2")
    texts = with_doc_key(docs)
    with small_batches(docs.sparkSession):
        ranges = _find_repeated_ranges(texts.drop("carried"), min_length, bucket_rows)
    return remove_ranges(texts, ranges)


@materialized
def _find_repeated_ranges(texts: DataFrame, length: int, bucket_rows: int) -> DataFrame:
    sampling = Sampling(length)
    levels = [
        materialize(
            map_batches(
                texts, partial(_sample_anchors, sampling=sampling), _WINDOW_SCHEMA
            )
        )
    ]
    while True:
        anchors = levels[-1].filter(col("key").isNotNull())
        bucket_sizes = anchors.groupBy("key").agg(count("*").alias("size"))
        buckets = materialize(bucket_sizes.filter(col("size") > 1))
        num_candidates, max_bucket_size = buckets.agg(
            F.sum("size"), F.max("size")
        ).first()
        if not num_candidates:
            break
        candidates = skew_join(anchors, buckets, ["key"]).select(
            *anchors.columns, _sub_bucket_id(bucket_rows)
        )
        candidate_docs = texts.join(
            broadcast_if_small(group_matches_by_doc(candidates), num_candidates),
            list(DOC_KEY),
        )
        contexts = map_batches(
            candidate_docs, partial(_extract_contexts, length=length), _CONTEXT_SCHEMA
        )
        if sampling.level:
            # Duplicate rows were already compared at the first level, so one copy is enough.
            contexts = contexts.distinct()
        find_windows = partial(_find_repeated_windows, sampling=sampling)
        levels.append(
            materialize(
                map_groups(contexts, ["key", "part"], find_windows, _WINDOW_SCHEMA)
            )
        )
        if max_bucket_size <= bucket_rows:
            break
        sampling = sampling.deeper()
    repeated = union_all(levels).filter(col("key").isNull())
    return repeated.select(
        *DOC_KEY, col("first").alias("start"), (col("last") + length).alias("stop")
    )


def _sub_bucket_id(bucket_rows: int) -> Column:
    """Return the sub-bucket in which an anchor is sorted, or 0 if its bucket is not split."""
    num_sub_buckets = ceil(col("size") / bucket_rows)
    sub_bucket = 1 + pmod(xxhash64(*DOC_KEY, "position"), num_sub_buckets)
    return when(num_sub_buckets > 1, sub_bucket).otherwise(0).alias("part")


def _build_window_columns(
    rows: pa.RecordBatch, texts: Texts, doc_offsets: np.ndarray, windows: Anchors
) -> Sequence:
    """Build ``_WINDOW_SCHEMA`` columns. ``doc_offsets`` is each text's start in its document."""
    text_idx = np.searchsorted(texts.offsets, windows.first, "right") - 1
    shift = doc_offsets[text_idx] - texts.offsets[text_idx]
    doc_positions = (
        pos + shift for pos in (windows.position, windows.first, windows.last)
    )
    return *(rows[name].take(text_idx) for name in DOC_KEY), windows.key, *doc_positions


def _make_resolved_anchors(first: np.ndarray, last: np.ndarray) -> Anchors:
    return Anchors(pa.nulls(len(first), pa.int64()), first, first, last)


def _sample_anchors(batches: Batches, sampling: Sampling) -> Iterator[Sequence]:
    for rows, texts in (chunk for batch in batches for chunk in text_chunks(batch)):
        window_counts = np.maximum(texts.lengths - sampling.length + 1, 0)
        run_lengths = np.column_stack(
            [window_counts, texts.lengths - window_counts]
        ).ravel()
        anchors = sampling.anchors(
            texts.data, np.tile([True, False], len(texts)).repeat(run_lengths)
        )
        text_ids = np.searchsorted(texts.offsets, anchors.first, "right")
        anchors, first, last = resolve_periodic_anchors(
            anchors, texts.data, text_ids, sampling
        )
        doc_offsets = np.zeros(len(texts), np.int64)
        yield _build_window_columns(rows, texts, doc_offsets, anchors)
        yield _build_window_columns(
            rows, texts, doc_offsets, _make_resolved_anchors(first, last)
        )


def _extract_contexts(batches: Batches, length: int) -> Iterator[Sequence]:
    """Yield each anchor with the bytes covered by its windows."""
    for rows, texts in (chunk for batch in batches for chunk in text_chunks(batch)):
        text_idx, matches = flatten_matches(rows)
        columns = *(rows[name].take(text_idx) for name in DOC_KEY), *matches.columns
        starts = texts.offsets[text_idx] + matches["first"].to_numpy()
        stops = texts.offsets[text_idx] + matches["last"].to_numpy() + length
        data = texts.data.tobytes()
        for low, high in split_into_chunks(
            lengths_to_offsets(stops - starts), CHUNK_BYTES
        ):
            ranges = zip(starts[low:high].tolist(), stops[low:high].tolist())
            contexts = [data[start:stop] for start, stop in ranges]
            yield *(column[low:high] for column in columns), contexts


def _find_repeated_windows(
    rows: pa.RecordBatch, buckets: np.ndarray, sampling: Sampling
) -> Iterator[Sequence]:
    """Yield each bucket's repeated windows, and re-anchor the distinct windows of sub-buckets."""
    contexts = Texts.of(rows["context"])
    num_rows = rows.num_rows
    position, first, last = (
        rows[name].to_numpy() for name in ("position", "first", "last")
    )
    min_lookback = position - last
    max_lookback = position - first
    anchor_pos = contexts.offsets[:-1] + max_lookback
    data = contexts.data
    forward = sort_suffixes(
        Suffixes(data, anchor_pos, contexts.offsets[1:] - anchor_pos), buckets
    )
    backward = sort_suffixes(
        Suffixes(data[::-1].copy(), len(data) - anchor_pos, max_lookback), buckets
    )

    in_sub_bucket = rows["part"].to_numpy() > 0
    unresolved = np.zeros(len(data), bool)
    first_dup = np.full(num_rows, -1)
    last_dup = np.full(num_rows, -1)
    for lookback in range(min_lookback.min(), max_lookback.max() + 1):
        row_idx = np.flatnonzero(
            (min_lookback <= lookback) & (lookback <= max_lookback)
        )
        left_ids = _label_lcp_intervals(*backward, lookback)
        right_ids = _label_lcp_intervals(*forward, sampling.length - lookback)
        window_ids = left_ids[row_idx] * num_rows + right_ids[row_idx]
        sort_idx = np.argsort(window_ids, kind="stable")
        row_idx = row_idx[sort_idx]
        is_boundary = np.diff(window_ids[sort_idx], prepend=-1, append=-1) != 0
        dup_rows = row_idx[~(is_boundary[:-1] & is_boundary[1:])]
        first_dup[dup_rows] = anchor_pos[dup_rows] - lookback
        last_dup[dup_rows] = np.maximum(last_dup[dup_rows], first_dup[dup_rows])
        unresolved[
            anchor_pos[row_idx[is_boundary[:-1] & in_sub_bucket[row_idx]]] - lookback
        ] = True

    # All windows of a row contain its anchor, so the repeated ones form one contiguous range.
    yield _build_window_columns(
        rows,
        contexts,
        first,
        _make_resolved_anchors(first_dup[last_dup >= 0], last_dup[last_dup >= 0]),
    )
    yield _build_window_columns(
        rows, contexts, first, sampling.deeper().anchors(data, unresolved)
    )


def _label_lcp_intervals(order: np.ndarray, lcp: np.ndarray, depth: int) -> np.ndarray:
    """Assign the same label to suffixes in a bucket that share their first ``depth`` bytes."""
    labels = np.empty(len(order), np.int64)
    labels[order] = np.cumsum(lcp < depth) - 1
    return labels

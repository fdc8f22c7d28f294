"""Byte-level BPE encoding and decoding, with merges vectorized over padded matrices.

Each task splits its texts into pre-tokens and encodes each distinct pre-token once. Pre-tokens of
similar length are batched as the rows of an id matrix. At each step, every row merges its leftmost
lowest-ranked pair, the matrix shrinks by one column, and finished rows are removed.

Token ids are serialized as binary values of little-endian unsigned 32-bit integers, the format
that training data loaders memory-map.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazeline.llm.arrays import expand_ranges, segment_sums, lengths_to_offsets
from hazeline.llm.pretokens import sanitize_utf8
from hazeline.llm.tasks import share
from hazeline.llm.texts import Texts, with_text_columns
from hazeline.llm.vocabulary import NO_MERGE, Vocabulary

TOKEN_ID_DTYPE = np.dtype("<u4")
# A matrix takes up to one merge step per column, so longer pre-tokens are merged with a heap.
PADDED_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
# Larger than for other steps, because pre-token deduplication saves more work on larger chunks.
ENCODE_CHUNK_BYTES = 2 << 20
_PAD = -1


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``text`` in full and add ``token_ids`` and ``n_tokens``, without a shuffle.

    Null or empty text produces no tokens, and invalid UTF-8 bytes are treated as U+FFFD. Document
    ids are not used, so rows with null ids and duplicate rows are preserved. Empty input produces
    empty output.
    """
    shared_vocabulary = share(docs.sparkSession, vocabulary)

    def encode_chunk(texts: Texts) -> Sequence:
        ids, offsets = encode_texts(texts, shared_vocabulary.value)
        return Texts.packed(ids, offsets), np.diff(offsets)

    schema = "token_ids binary, n_tokens long"
    return with_text_columns(
        docs, sanitize_utf8("text"), encode_chunk, schema, ENCODE_CHUNK_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column; null decodes to empty bytes.

    The result is binary because a token sequence may end in the middle of a character. An
    out-of-vocabulary id raises an error.
    """
    shared_tokens = share(df.sparkSession, vocabulary.tokens)

    def decode_chunk(packed: Texts) -> Sequence:
        tokens = shared_tokens.value.take(packed.data.view(TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise ValueError("token_ids hold an id that is not in the vocabulary")
        pieces = Texts.of(tokens)
        return [
            Texts(
                pieces.data, pieces.offsets[packed.offsets // TOKEN_ID_DTYPE.itemsize]
            )
        ]

    return with_text_columns(df, col("token_ids"), decode_chunk, "decoded binary")


def encode_texts(texts: Texts, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Encode valid UTF-8 ``texts`` and return a ragged array of token ids as (values, offsets)."""
    pretokens = vocabulary.splitter.split(texts)
    ids, offsets = _encode_pretokens(pretokens.distinct, vocabulary)
    encoded = pa.LargeListArray.from_arrays(offsets, ids).take(pretokens.positions)
    return encoded.values.to_numpy(), encoded.offsets.to_numpy()[pretokens.offsets]


def _encode_pretokens(
    pretokens: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    pieces = Texts.of(pretokens)
    starts = pieces.offsets[:-1]
    lengths = pieces.lengths
    byte_ids = vocabulary.byte_ids[pieces.data]
    # A pre-token never has more tokens than bytes, so its ids can be stored at its byte offsets.
    ids = np.full(len(byte_ids), _PAD, np.int32)
    match_idx = pc.index_in(pretokens, vocabulary.whole).fill_null(-1).to_numpy()
    ids[starts[match_idx >= 0]] = vocabulary.whole_ids[match_idx[match_idx >= 0]]
    buckets = np.where(match_idx < 0, np.searchsorted(PADDED_WIDTHS, lengths), -1)
    for bucket, width in enumerate(PADDED_WIDTHS):
        if len(rows := np.flatnonzero(buckets == bucket)):
            positions = expand_ranges(starts[rows], lengths[rows])
            mask = np.arange(width + 1) < lengths[rows, None]
            matrix = np.full(mask.shape, _PAD, np.int32)
            matrix[mask] = byte_ids[positions]
            ids[positions] = apply_merges_batched(matrix, vocabulary)[mask]
    if len(long_rows := np.flatnonzero(buckets == len(PADDED_WIDTHS))):
        ranks = vocabulary.pair_ranks()
        merged_ids = vocabulary.merged_ids.tolist()
        for start, stop in zip(starts[long_rows], pieces.offsets[long_rows + 1]):
            ids[start:stop] = apply_merges_long_row(
                byte_ids[start:stop].tolist(), ranks, merged_ids
            )
    is_token = ids != _PAD
    return ids[is_token].astype(TOKEN_ID_DTYPE), lengths_to_offsets(
        segment_sums(is_token, pieces.offsets)
    )


def apply_merges_batched(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply all BPE merges to each row of a matrix. The last column must contain only padding."""
    result, rows = np.full_like(ids, _PAD), np.arange(len(ids))
    ranks = np.full_like(ids, NO_MERGE)
    ranks[:, :-2] = vocabulary.ranks(ids[:, :-2], ids[:, 1:-1])
    while len(rows):
        pos = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(rows)), pos]
        if (done := min_rank == NO_MERGE).any():
            result[rows[done], : ids.shape[1]] = ids[done]
            active = np.flatnonzero(~done)
            rows, ids, ranks, pos, min_rank = (
                array.take(active, axis=0)
                for array in (rows, ids, ranks, pos, min_rank)
            )
        shift_mask = np.arange(ids.shape[1] - 1) > pos[:, None]
        ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
        ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
        row_idx = np.arange(len(rows))
        ids[row_idx, pos] = merged = vocabulary.merged_ids[min_rank]
        # Only pairs adjacent to the merged token change. Column -1 is padding and stays unranked.
        ranks[row_idx, pos - 1] = vocabulary.ranks(ids[row_idx, pos - 1], merged)
        ranks[row_idx, pos] = vocabulary.ranks(merged, ids[row_idx, pos + 1])
    return result


def apply_merges_long_row(
    ids: list[int], ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Apply the same merges as ``apply_merges_batched`` to a single row in O(n log n).

    Ids removed by a merge are replaced with padding.
    """
    length, ids = len(ids), [*ids, _PAD]
    prev_pos = list(range(-1, length))
    next_pos = list(range(1, length + 2))
    heap = [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(ids, ids[1:]))
        if pair in ranks
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        right_pos = next_pos[pos]
        if ranks.get((ids[pos], ids[right_pos])) != rank:
            continue
        ids[pos], ids[right_pos] = merged_ids[rank], _PAD
        next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
        for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            if (rank := ranks.get((ids[left], ids[right]))) is not None:
                heapq.heappush(heap, (rank, left))
    return ids[:-1]

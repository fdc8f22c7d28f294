"""Pack examples into training sequences with multi-dimensional bin packing.

A sequence is a bin with limits on tokens, segments and loss tokens. Bins are filled one at a time,
always choosing the piece whose demand vector has the largest dot product with the remaining
capacity (Panigrahy et al., "Heuristics for vector bin packing", 2011). Pieces are hash-partitioned
into pools that are packed independently, which also mixes the sources of a corpus.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    pmod,
    repeat,
    rpad,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from hazeline.llm.arrays import lengths_to_offsets, split_into_chunks
from hazeline.llm.bpe import ENCODE_CHUNK_BYTES, TOKEN_ID_DTYPE, encode_texts
from hazeline.llm.pretokens import sanitize_utf8
from hazeline.llm.staging import materialize
from hazeline.llm.tasks import Batches, map_batches, map_groups, share
from hazeline.llm.texts import Texts
from hazeline.llm.vocabulary import Vocabulary

# Pools are large enough that one partially filled sequence per pool wastes negligible space.
POOL_BYTES = 4 << 20
POOL_EXAMPLES = 4096
# Duplicate rows hash to the same pool, unless some id has more rows than this and they are salted.
POOL_REPEATS = 256
_SEQUENCE_BITS = 32

_PIECE_SCHEMA = "doc_id long, doc_tokens long, start long, length long, loss_tokens long, token_ids binary"


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for one sequence.

    If no piece fits a gap of more than ``max_gap`` tokens, one is split to fill it. With
    ``max_gap=None``, an example is split only if it exceeds a limit on its own.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    max_gap: int | None = 8

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    limits: PackingLimits = PackingLimits(),
    *,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id`` and pack the tokens into sequences.

    For instruction data, ``prompt`` names a column whose tokens are prepended and masked out of the
    loss.

    Returns one row per piece with ``doc_id``, ``doc_tokens`` (token count of the whole example),
    ``start`` (token offset in the example), ``length``, ``loss_tokens`` (number of trailing tokens
    that count toward the loss), ``token_ids``, ``sequence_id`` and ``offset`` (position in the
    sequence, contiguous from 0). Every token belongs to exactly one piece. Sequence ids are unique
    but not consecutive. Unless an id has more than ``POOL_REPEATS`` rows, the result is independent
    of row order and partitioning.

    Other columns are ignored. A null or empty text encodes to just ``end_id``, and a long one is
    split. Null ids and duplicate rows are packed like any other row. Empty input returns an empty
    result.
    """
    texts = examples.select(
        col("doc_id").cast("long"),
        (sanitize_utf8(prompt) if prompt else lit("")).alias("prompt"),
        sanitize_utf8("text").alias("text"),
    )
    size_bytes = F.sum(octet_length(concat_ws("", "prompt", "text")))
    stats_per_id = texts.groupBy("doc_id").agg(
        count("*").alias("rows"), size_bytes.alias("bytes")
    )
    aggregates = map(zeroifnull, (F.sum("rows"), F.sum("bytes"), F.max("rows")))
    num_rows, total_bytes, max_rows_per_id = stats_per_id.agg(*aggregates).first()
    num_pools = math.ceil(max(1, num_rows / POOL_EXAMPLES, total_bytes / POOL_BYTES))
    broadcast_vocabulary = share(examples.sparkSession, vocabulary)
    encode_batches = partial(
        _encode_and_split, vocabulary=broadcast_vocabulary, end_id=end_id, limits=limits
    )
    pieces = map_batches(texts, encode_batches, _PIECE_SCHEMA)
    if max_rows_per_id > POOL_REPEATS:
        # Materialize the generated ids so that a retried task sends each piece to the same pool.
        pieces = materialize(pieces.withColumn("serial", monotonically_increasing_id()))
    return map_groups(
        pieces.withColumn("pool", pmod(xxhash64(*pieces.columns), lit(num_pools))),
        ["pool"],
        partial(_pack_pools, limits=limits),
        f"{_PIECE_SCHEMA}, sequence_id long, offset long",
        order=pieces.columns,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with unpadded ``token_ids`` and ordered ``segments``."""
    segment = struct("offset", "length", "loss_tokens", "doc_id", "start")
    return pieces.groupBy("sequence_id").agg(
        expr("listagg(token_ids) within group (order by offset)").alias("token_ids"),
        array_sort(collect_list(segment)).alias("segments"),
    )


def assemble_padded_sequences(
    pieces: DataFrame, pad_id: int, limits: PackingLimits = PackingLimits()
) -> DataFrame:
    """Assemble sequences and pad them with ``pad_id`` to the ``limits`` used for packing.

    Adds ``loss_mask`` with one byte per token: 1 for loss tokens, 0 for prompts and padding.
    """

    def build_segment_mask(segment: Column) -> Column:
        ones = repeat(lit("\1"), segment["loss_tokens"])
        return lpad(ones, segment["length"], "\0")

    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    mask = array_join(transform("segments", build_segment_mask), "")
    return assemble_sequences(pieces).withColumns(
        {
            "token_ids": rpad(
                "token_ids", limits.tokens * TOKEN_ID_DTYPE.itemsize, padding
            ),
            "loss_mask": rpad(mask, limits.tokens, "\0").cast("binary"),
        }
    )


def _longest_fitting_prefix(
    length: int, loss_tokens: int, token_capacity: int, loss_capacity: int
) -> tuple[int, int]:
    """Return the length and loss token count of the longest prefix of a piece that fits."""
    prefix_length = min(length, token_capacity, length - loss_tokens + loss_capacity)
    return prefix_length, max(0, prefix_length - (length - loss_tokens))


def _encode_and_split(
    batches: Batches, vocabulary: Broadcast, end_id: int, limits: PackingLimits
) -> Iterator[Sequence]:
    """Tokenize the examples and split them into pieces that fit an empty sequence."""
    end_token = pa.scalar(np.array(end_id, TOKEN_ID_DTYPE).tobytes(), pa.large_binary())
    separator = pa.scalar(b"", pa.large_binary())
    for batch in batches:
        columns = Texts.of(batch["prompt"]), Texts.of(batch["text"])
        for low, high in split_into_chunks(
            columns[0].offsets + columns[1].offsets, ENCODE_CHUNK_BYTES
        ):
            encoded = [
                encode_texts(column.slice(low, high), vocabulary.value)
                for column in columns
            ]
            prompt_lengths, text_lengths = (
                np.diff(offsets).tolist() for _, offsets in encoded
            )
            pieces = []
            for row, prompt_length, loss_tokens in zip(
                range(low, high), prompt_lengths, text_lengths
            ):
                start = 0
                doc_tokens = prompt_length + loss_tokens + 1
                loss_tokens = loss_tokens + 1
                while start < doc_tokens:
                    prefix = _longest_fitting_prefix(
                        doc_tokens - start,
                        loss_tokens,
                        limits.tokens,
                        limits.loss_tokens,
                    )
                    pieces.append((row, doc_tokens, start, *prefix))
                    start = start + prefix[0]
                    loss_tokens = loss_tokens - prefix[1]
            row, doc_tokens, start, length, loss_tokens = np.array(pieces).T
            packed = (Texts.packed(*part).to_arrow() for part in encoded)
            token_bytes = Texts.of(
                pc.binary_join_element_wise(*packed, end_token, separator)
            ).data
            token_ids = Texts(
                token_bytes, lengths_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
            )
            yield batch["doc_id"].take(
                row
            ), doc_tokens, start, length, loss_tokens, token_ids


def bin_pack_pieces(
    lengths: np.ndarray, loss_counts: np.ndarray, limits: PackingLimits
) -> np.ndarray:
    """Greedily pack pieces that each fit an empty sequence, breaking ties by input order.

    Returns rows of (piece index, offset in piece, length, loss tokens, sequence, offset in sequence).
    """
    lengths, loss_counts, consumed = (
        lengths.copy(),
        loss_counts.copy(),
        np.zeros_like(lengths),
    )
    placements = []
    num_pending = len(lengths)
    sequence = 0
    while num_pending:
        tokens_left = limits.tokens
        segments_left = limits.segments
        loss_left = limits.loss_tokens
        while num_pending and tokens_left and segments_left:
            # Normalize demand and capacity by their limits. A fully placed piece has length 0.
            scores = (
                lengths * (tokens_left / limits.tokens**2)
                + (lengths > 0) * (segments_left / limits.segments**2)
                + loss_counts * (loss_left / limits.loss_tokens**2)
            )
            feasible_scores = scores * (
                (lengths <= tokens_left) & (loss_counts <= loss_left)
            )
            if not feasible_scores[best := feasible_scores.argmax()]:
                if limits.max_gap is None or tokens_left <= limits.max_gap:
                    break
                best = scores.argmax()
            length, loss_tokens = _longest_fitting_prefix(
                lengths[best], loss_counts[best], tokens_left, loss_left
            )
            if not length:
                break
            placements.append(
                (
                    best,
                    consumed[best],
                    length,
                    loss_tokens,
                    sequence,
                    limits.tokens - tokens_left,
                )
            )
            consumed[best] += length
            lengths[best] -= length
            loss_counts[best] -= loss_tokens
            num_pending -= not lengths[best]
            tokens_left = tokens_left - length
            segments_left = segments_left - 1
            loss_left = loss_left - loss_tokens
        sequence += 1
    return np.array(placements, np.int64).reshape(-1, 6)


def _pack_pools(
    batch: pa.RecordBatch, offsets: np.ndarray, limits: PackingLimits
) -> Iterator[Sequence]:
    for low, high in zip(offsets, offsets[1:]):
        pool = batch[low:high]
        demands = pool["length"].to_numpy(), pool["loss_tokens"].to_numpy()
        piece_index, piece_offset, length, loss_tokens, sequence, offset = (
            bin_pack_pieces(*demands, limits).T
        )
        token_ids = Texts.of(pool["token_ids"])
        starts = token_ids.offsets[piece_index] + piece_offset * TOKEN_ID_DTYPE.itemsize
        stops = starts + length * TOKEN_ID_DTYPE.itemsize
        yield (
            pool["doc_id"].take(piece_index),
            pool["doc_tokens"].take(piece_index),
            pool["start"].to_numpy()[piece_index] + piece_offset,
            length,
            loss_tokens,
            [
                token_ids.data[start:stop].tobytes()
                for start, stop in zip(starts, stops)
            ],
            (pool["pool"][0].as_py() << _SEQUENCE_BITS) + sequence,
            offset,
        )

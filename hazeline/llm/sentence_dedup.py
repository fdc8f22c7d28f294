"""Deduplicate passages by matching spans of consecutive sentences.

Implements the three-sentence rule of Raffel et al. ("Exploring the limits of transfer learning with
a unified text-to-text transformer", 2020), with word-count thresholds on what qualifies as a span.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hazeline.llm.arrays import GOLDEN_RATIO_64, hash_ranges, parent_indices
from hazeline.llm.removal import DOC_KEY, DOC_KEY_SCHEMA, with_doc_key, remove_ranges
from hazeline.llm.repetition import mark_duplicates
from hazeline.llm.skew import skew_join
from hazeline.llm.staging import materialize, materialized
from hazeline.llm.tasks import Batches, map_batches
from hazeline.llm.texts import Spans, Texts, text_chunks

SENTENCE_TERMINATORS = b".!?"
CLOSING_MARKS = b"\"')]"

# Use two 64-bit hashes, since a single one would collide across the 10^12 spans of a large corpus.
_HASH_KEY = ("key_high", "key_low")
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, key_high long, key_low long, start int, stop int"


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as at least ``sentences`` consecutive sentences and ``min_words`` words.

    The word minimum prevents chance matches on short sequences like "Yes. No. Why?". A sequence
    that reaches ``enough_words`` qualifies with fewer sentences, so long sentences aren't missed.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence, and 1 <= min_words <= enough_words"
            )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove every sentence covered by a duplicate span, keeping the span's first occurrence.

    A sentence ends at a line break or at a word ending in one of ``SENTENCE_TERMINATORS``,
    optionally followed by one of ``CLOSING_MARKS``. Span comparison ignores whitespace between
    sentences. Occurrences are ordered by ``doc_id``, then by position. Of the whitespace before
    and after a removed range, the side with more line breaks is kept.

    Replaces ``text`` with the deduplicated text, and adds ``removed`` (``start`` and ``stop``
    offsets in UTF-8 bytes) and ``n_removed`` (total bytes in those ranges). Texts without
    duplicates, including null and empty ones, are unchanged. Rows that share an id are not
    deduplicated against each other, and null ids sort last. Empty input yields empty output.
    """
    texts = with_doc_key(docs)
    deduped = remove_ranges(
        texts, _find_duplicate_spans(texts.drop("carried"), rule), _join_remaining_parts
    )
    return deduped.withColumn("text", col("remaining").cast("string")).drop("remaining")


@materialized
def _find_duplicate_spans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    spans = materialize(
        map_batches(texts, partial(_hash_spans, rule=rule), _SPAN_SCHEMA)
    )
    first_in_text = spans.filter(col(_HASH_KEY[0]).isNotNull())
    groups = first_in_text.groupBy(*_HASH_KEY).agg(
        count("*").alias("size"), F.min("rank").alias("first_rank")
    )
    repeated = skew_join(
        first_in_text, materialize(groups.filter(col("size") > 1)), _HASH_KEY
    )
    cross_doc_duplicates = repeated.filter(col("rank") > col("first_rank")).select(
        *spans.columns
    )
    return cross_doc_duplicates.union(spans.filter(col(_HASH_KEY[0]).isNull())).drop(
        *_HASH_KEY
    )


def _split_sentences(texts: Texts) -> tuple[Spans, np.ndarray]:
    """Split ``texts`` into sentences, returning their spans and their offsets in words."""
    words, data = texts.words(), texts.data
    has_closing_mark = np.isin(data[words.ends - 1], list(CLOSING_MARKS)) & (
        words.ends - words.starts > 1
    )
    is_start = np.append(
        True,
        np.isin(data[words.ends - 1 - has_closing_mark], list(SENTENCE_TERMINATORS)),
    )
    is_start[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    is_start[words.offsets] = True
    word_offsets = np.flatnonzero(is_start)
    offsets = np.searchsorted(word_offsets, words.offsets)
    return (
        Spans(
            data,
            words.starts[word_offsets[:-1]],
            words.ends[word_offsets[1:] - 1],
            offsets,
        ),
        word_offsets,
    )


def _find_covering_spans(
    offsets: np.ndarray, word_offsets: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence ranges to hash so that every duplicate span is fully removed.

    These are the spans of ``rule.sentences`` sentences, the shortest spans starting and ending at
    each sentence, and the two-sentence spans, which cover the whitespace between long sentences.
    Any other span is the union of two overlapping shorter ones, which repeat wherever it does.
    """
    idx = np.arange(offsets[-1])
    min_words_stop, enough_words_stop = (
        np.searchsorted(word_offsets, word_offsets[:-1] + threshold)
        for threshold in (rule.min_words, rule.enough_words)
    )
    min_stop = np.clip(idx + rule.sentences, min_words_stop, enough_words_stop)
    max_start = np.searchsorted(min_stop, idx + 1, side="right") - 1
    stops = (np.maximum(min_stop, idx + length) for length in (1, 2, rule.sentences))
    start = np.concatenate([idx, idx, idx, max_start])
    stop = np.concatenate([*stops, idx + 1])
    in_bounds = (start >= 0) & (stop <= offsets[parent_indices(offsets)[start] + 1])
    # Sort and deduplicate, or a span could be flagged as a duplicate of a later span or of itself.
    return np.divmod(
        np.unique((start * len(word_offsets) + stop)[in_bounds]), len(word_offsets)
    )


def _hash_spans(batches: Batches, rule: SpanRule) -> Iterator[Sequence]:
    """Yield the covering spans with their hash keys. Duplicates within a text get a null key."""
    for rows, texts in (chunk for batch in batches for chunk in text_chunks(batch)):
        sentences, word_offsets = _split_sentences(texts)
        start, stop = _find_covering_spans(sentences.offsets, word_offsets, rule)
        text_idx = parent_indices(sentences.offsets)[start]
        keys = [
            hash_ranges(sentences.hashes(seed).view(np.uint8), 8 * start, 8 * stop)
            for seed in range(len(_HASH_KEY))
        ]
        is_duplicate = mark_duplicates(
            keys[0] + text_idx.astype(np.uint64) * GOLDEN_RATIO_64
        )
        yield (
            *(rows[name].take(text_idx) for name in DOC_KEY),
            *(pa.array(key.view(np.int64), mask=is_duplicate) for key in keys),
            sentences.starts[start] - texts.offsets[text_idx],
            sentences.ends[stop - 1] - texts.offsets[text_idx],
        )


def _join_remaining_parts(parts: list[bytes]) -> bytes:
    """Join the retained parts, keeping one whitespace separator at each interior removal."""
    pieces, separator = [], b""
    for index, part in enumerate(parts):
        stripped = part.strip()
        leading_space = part[: len(part) - len(part.lstrip())]
        separator = max(
            separator,
            leading_space,
            key=lambda space: (space.count(b"\n"), bool(space)),
        )
        if stripped:
            pieces += [separator if pieces or index == 0 else b"", stripped]
            separator = part[len(leading_space) + len(stripped) :]
    return b"".join(pieces) + (separator if parts[-1].strip() else b"")

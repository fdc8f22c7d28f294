"""Rule-based quality filtering with count heuristics and a trusted-to-raw likelihood ratio.

Trusted documents and the full corpus are each modeled as a multinomial over hashed unigrams and
bigrams (Xie et al., "Data selection for language models via importance resampling", 2023). Instead
of resampling, each document's mean log-likelihood ratio is compared with a fixed threshold.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazeline.llm.arrays import GOLDEN_RATIO_64, segment_sums, mix64, parent_indices
from hazeline.llm.repetition import (
    count_duplicate_lines,
    factorize_spans_per_text,
    count_repeated_words,
)
from hazeline.llm.tasks import share, sum_over_rows
from hazeline.llm.texts import IS_WORD_BYTE, Texts, text_chunks, with_text_columns
from hazeline.llm.trust import label_trusted_texts

SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_STARTS_WORD_CHARACTER = bytes(
    IS_WORD_BYTE[byte] and byte >> 6 != 0b10 for byte in range(256)
)
# A token is either a run of ASCII punctuation or a run of other word bytes.
_TOKEN_CLASS_TABLE = bytes(
    IS_WORD_BYTE[byte] + (chr(byte) in string.punctuation) for byte in range(256)
)
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    log_ratio double"""


def hash_ngrams(texts: Texts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    tokens = texts.runs(texts.translated(_TOKEN_CLASS_TABLE))
    text_indices = parent_indices(tokens.offsets)
    unigrams = tokens.hashes()
    same_text = text_indices[1:] == text_indices[:-1]
    bigrams = mix64(unigrams[:-1] * GOLDEN_RATIO_64 + unigrams[1:])[same_text]
    hashes = np.concatenate([unigrams, bigrams])
    return np.concatenate([text_indices, text_indices[1:][same_text]]), (
        hashes % np.uint64(buckets)
    ).view(np.int64)


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    buckets: int = 1 << 16,
    smoothing: float = 2.0,
) -> np.ndarray:
    """Return each bucket's log-probability ratio of trusted documents to all documents.

    ``trusted`` lists ids from ``docs`` in its ``doc_id`` column. All n-grams are counted in one pass.
    ``smoothing`` is a pseudocount added to each trusted bucket and, proportionally, to each raw
    bucket, so buckets with little data get a log ratio near 0. With no trusted text, all are 0.
    """

    def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(2 * buckets)
        for rows, texts in text_chunks(batch):
            text_indices, bucket_ids = hash_ngrams(texts, buckets)
            label_offsets = rows["trusted"].to_numpy(zero_copy_only=False) * buckets
            counts += np.bincount(
                label_offsets[text_indices] + bucket_ids, minlength=2 * buckets
            )
        return counts.reshape(2, buckets)

    untrusted_counts, trusted_counts = sum_over_rows(
        label_trusted_texts(docs, trusted), count_ngrams, (2, buckets)
    )
    if not trusted_counts.any():
        return np.zeros(buckets)
    raw_counts = untrusted_counts + trusted_counts
    return np.log(trusted_counts + smoothing) - np.log(
        raw_counts * (trusted_counts.sum() / raw_counts.sum()) + smoothing
    )


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.5,
) -> DataFrame:
    """Compute quality metrics for each text and flag the rows to keep, without a shuffle.

    Words are split on ASCII whitespace. Adds ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters in ``SYMBOLS``), ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words`` (words in repeated trigrams), ``log_ratio`` (the mean of
    ``log_ratios`` over the n-grams), ``base_failed`` (too few words or too many repeated words) and
    ``kept`` (not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``). The threshold is
    a fixed negative value rather than a quantile, so it drops nothing from an already clean corpus.

    A null or empty text gets 0 for every metric and fails. Texts are never truncated. Ids are not
    used, so rows with null ids and duplicate rows are preserved. Empty input returns an empty result.
    """
    broadcast_ratios = share(docs.sparkSession, log_ratios)

    def compute_metrics(texts: Texts) -> Sequence:
        words = texts.words()
        text_indices, bucket_ids = hash_ngrams(texts, len(broadcast_ratios.value))
        ngram_counts = np.bincount(text_indices, minlength=len(texts))
        return (
            words.counts,
            segment_sums(texts.translated(_STARTS_WORD_CHARACTER), texts.offsets),
            segment_sums(texts.translated(_IS_SYMBOL), texts.offsets),
            count_duplicate_lines(texts, words),
            count_repeated_words(words, factorize_spans_per_text(words)),
            np.bincount(text_indices, broadcast_ratios.value[bucket_ids], len(texts))
            / np.maximum(ngram_counts, 1),
        )

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return with_text_columns(
        docs, col("text"), compute_metrics, _METRICS_SCHEMA
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("log_ratio") >= min_log_ratio),
        }
    )

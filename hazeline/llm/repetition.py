"""Exact counts of duplicate lines and repeated n-grams within each text."""

import numpy as np
import pandas as pd

from hazeline.llm.arrays import expand_ranges, segment_sums, parent_indices
from hazeline.llm.texts import Spans, Texts

PHRASE_WORDS = 3


def mark_duplicates(keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every occurrence of a key except the first."""
    return pd.Index(keys, copy=False).duplicated()


def factorize_spans_per_text(spans: Spans) -> np.ndarray:
    """Encode each distinct (text, span content) pair as an integer less than the span count."""
    return pd.factorize(
        parent_indices(spans.offsets) * len(spans.starts) + spans.codes()
    )[0]


def count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = texts.runs(texts.data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    return segment_sums(
        mark_duplicates(factorize_spans_per_text(lines)) & has_words, lines.offsets
    )


def count_repeated_words(words: Spans, codes: np.ndarray) -> np.ndarray:
    """Count the words in each text covered by an n-gram (n = ``PHRASE_WORDS``) repeated within it.

    ``codes`` is the result of ``factorize_spans_per_text(words)``.
    """
    starts = expand_ranges(
        words.offsets[:-1], np.maximum(words.counts - PHRASE_WORDS + 1, 0)
    )
    ngram_codes = codes[starts]
    for offset in range(1, PHRASE_WORDS):
        ngram_codes = pd.factorize(ngram_codes * len(codes) + codes[starts + offset])[0]
    repeated_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    covered = np.zeros(len(codes), bool)
    for offset in range(PHRASE_WORDS):
        covered[repeated_starts + offset] = True
    return segment_sums(covered, words.offsets)

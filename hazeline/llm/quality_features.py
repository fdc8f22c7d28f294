"""Length-normalized text features for the quality classifier."""

import string

import numpy as np

from hazeline.llm.arrays import segment_sums, parent_indices
from hazeline.llm.repetition import (
    count_duplicate_lines,
    factorize_spans_per_text,
    count_repeated_words,
)
from hazeline.llm.texts import Texts

# Classes for the byte histogram. Unlisted bytes, such as non-ASCII ones, count as lowercase.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    "".join(chr(code) for code in range(32) if chr(code) not in "\t\n\r"),
    *string.punctuation,
)
WORD_LENGTH_EDGES = (2, 4, 7, 12, 20, 40)
WORD_BUCKETS = 64
NUM_FEATURES = len(BYTE_CLASSES) + len(WORD_LENGTH_EDGES) + 1 + WORD_BUCKETS + 3

_BYTE_CLASS_TABLE = bytes(
    next(
        (class_id for class_id, chars in enumerate(BYTE_CLASSES) if chr(byte) in chars),
        0,
    )
    for byte in range(256)
)


def extract_text_features(texts: Texts) -> np.ndarray:
    """Return ``NUM_FEATURES`` values in [0, 1] for each full text, all zeros for an empty one.

    The features are histograms of byte classes, word lengths and hashed words, followed by
    repetition ratios. Byte class frequencies are square-rooted to give rare classes more weight.
    """
    words = texts.words()
    codes = factorize_spans_per_text(words)
    repeats_previous = np.zeros(len(codes), bool)
    repeats_previous[1:] = codes[1:] == codes[:-1]
    word_count = np.maximum(words.counts, 1)
    line_count = segment_sums(texts.data == ord("\n"), texts.offsets) + 1
    length_bins = np.searchsorted(WORD_LENGTH_EDGES, words.ends - words.starts)
    word_buckets = (words.hashes() % np.uint64(WORD_BUCKETS)).view(np.int64)
    columns = (
        np.sqrt(
            _normalized_histograms(
                texts.translated(_BYTE_CLASS_TABLE), texts.offsets, len(BYTE_CLASSES)
            )
        ),
        _normalized_histograms(length_bins, words.offsets, len(WORD_LENGTH_EDGES) + 1),
        _normalized_histograms(word_buckets, words.offsets, WORD_BUCKETS),
        count_repeated_words(words, codes) / word_count,
        segment_sums(repeats_previous, words.offsets) / word_count,
        count_duplicate_lines(texts, words) / line_count,
    )
    return np.column_stack(columns).astype(np.float32)


def _normalized_histograms(
    bin_ids: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    counts = np.bincount(
        parent_indices(offsets) * num_bins + bin_ids, minlength=len(sizes) * num_bins
    )
    return counts.reshape(-1, num_bins) / np.maximum(sizes, 1)[:, None]

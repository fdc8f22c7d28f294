"""Pre-tokenization for byte-level BPE: split texts into the spans within which merges apply.

The split is equivalent to ``PRETOKEN_PATTERN``, but is vectorized over all bytes using the classes
of adjacent characters, which is several times faster than running the regex.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import col, make_valid_utf8

from hazeline.llm.arrays import expand_ranges
from hazeline.llm.texts import Texts

# The split pattern used by common byte-level vocabularies, and the contractions it matches.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

OTHER, LETTER, NUMBER, SPACE = range(4)
_CHAR_CLASS_PATTERN = regex.compile(r"(\p{L})|(\p{N})|(\s)")


def character_kind(character: str) -> int:
    """Return the ``PRETOKEN_PATTERN`` character class that ``character`` belongs to."""
    match = _CHAR_CLASS_PATTERN.match(character)
    return match.lastindex if match else OTHER


_ASCII_CHAR_CLASSES = bytes(character_kind(chr(byte)) for byte in range(128)).ljust(
    256, b"\0"
)


def sanitize_utf8(column: str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, as pre-tokenization requires valid UTF-8."""
    return make_valid_utf8(col(column))


@dataclass(frozen=True)
class Pretokens:
    """Each text's pre-tokens, dictionary-encoded as a ragged array of indices into ``distinct``."""

    distinct: pa.Array
    positions: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Pretokenizer:
    """Splits texts by ``PRETOKEN_PATTERN``, keeping ``special`` tokens intact."""

    special: Sequence[bytes] = ()
    kind_of: Callable[[str], int] = character_kind

    def split(self, texts: Texts) -> Pretokens:
        data = texts.data
        char_classes = self._kinds(texts)
        special_starts, special_stops = self._find_special(texts)
        boundaries = np.unique(
            np.concatenate([texts.offsets, special_starts, special_stops])
        )
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = char_classes[1:] != char_classes[:-1]
        is_start[boundaries] = False
        _split_trailing_whitespace(is_start, data, char_classes)
        is_start[boundaries] = True
        _split_off_contractions(is_start, data, boundaries)
        is_start[
            expand_ranges(special_starts + 1, special_stops - special_starts - 1)
        ] = False
        split_points = np.flatnonzero(is_start)
        encoded = Texts(data, split_points).to_arrow().dictionary_encode()
        offsets = np.searchsorted(split_points, texts.offsets)
        return Pretokens(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def _kinds(self, texts: Texts) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = texts.translated(_ASCII_CHAR_CLASSES)
        non_ascii = np.flatnonzero(texts.data >= 0x80)
        code_points = np.frombuffer(
            texts.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        class_table = np.bincount(code_points)
        distinct_code_points = np.flatnonzero(class_table)
        class_table[distinct_code_points] = [
            self.kind_of(chr(code_point)) for code_point in distinct_code_points
        ]
        char_classes[non_ascii] = class_table[code_points].repeat(
            2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        return char_classes

    def _find_special(self, texts: Texts) -> np.ndarray:
        data, spans = texts.data.tobytes(), []
        if any(token in data for token in self.special):
            longest_first = sorted(self.special, key=len, reverse=True)
            pattern = regex.compile(b"|".join(map(regex.escape, longest_first)))
            for start, stop in zip(texts.offsets.tolist(), texts.offsets[1:].tolist()):
                spans += [match.span() for match in pattern.finditer(data, start, stop)]
        return np.array(spans, np.int64).reshape(-1, 2).T


def _split_trailing_whitespace(
    is_start: np.ndarray, data: np.ndarray, char_classes: np.ndarray
) -> None:
    """Split off the last whitespace character before other text; a plain space prefixes that text."""
    last_space = np.flatnonzero(is_start[1:] & (char_classes == SPACE))
    is_start[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation_byte := data[last_space] >> 6 == 0b10).any():
        last_space = last_space - is_continuation_byte
    is_start[last_space] = True


def _split_off_contractions(
    is_start: np.ndarray, data: np.ndarray, boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    bytes_to_boundary = (
        boundaries[np.searchsorted(boundaries, apostrophes, "right")] - apostrophes
    )
    for contraction in CONTRACTIONS:
        matches = apostrophes[bytes_to_boundary >= len(contraction)]
        for offset, byte in enumerate(contraction):
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True

"""Byte-level BPE vocabularies, loaded from tiktoken rank files or Hugging Face tokenizer files."""

import base64
import json
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers.pre_tokenizers import ByteLevel

from hazeline.llm.arrays import HashIndex
from hazeline.llm.pretokens import LETTER, NUMBER, OTHER, SPACE, Pretokenizer

NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """A BPE vocabulary: the bytes of each token, and the rank and resulting token of each merge."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Mapping[tuple[bytes, bytes], int],
        whole_tokens: Iterable[bytes],
        splitter: Pretokenizer,
    ):
        """``merges`` maps token pairs to ranks. Pre-tokens in ``whole_tokens`` bypass merging."""
        self.splitter = splitter
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self.whole = pa.array(whole_tokens, pa.large_binary())
        self.whole_ids = np.array(
            [ids[token] for token in self.whole.to_pylist()], np.int32
        )
        pairs = np.array([(ids[left], ids[right]) for left, right in merges]).reshape(
            -1, 2
        )
        self._pairs = HashIndex(_pair_keys(*pairs.astype(np.int32).T))
        self._ranks = np.array([*merges.values(), NO_MERGE], np.int32)
        self.merged_ids = np.zeros(max(merges.values(), default=0) + 1, np.int32)
        self.merged_ids[self._ranks[:-1]] = [
            ids[left + right] for left, right in merges
        ]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or ``NO_MERGE``. Negative ids never merge."""
        indices = self._pairs.find(_pair_keys(left, right).ravel())
        return self._ranks[indices].reshape(left.shape)

    def pair_ranks(self) -> dict[tuple[int, int], int]:
        """Return the merge ranks as a dict, for single-pair lookups."""
        pairs = (divmod(key, 1 << 32) for key in self._pairs.keys.tolist())
        return dict(zip(pairs, self._ranks.tolist()))


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left.astype(np.int64) << 32) | right).view(np.uint64)


def read_rank_file(path: str) -> Vocabulary:
    """Load a ``.tiktoken`` file, in which two tokens merge if their concatenation has a rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    merges = {
        (token[:split_at], token[split_at:]): rank
        for token, rank in ids.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ids and token[split_at:] in ids
    }
    return Vocabulary(
        ids, merges, list(ids), Pretokenizer(kind_of=_build_tiktoken_char_classifier())
    )


def _build_tiktoken_char_classifier() -> Callable[[str], int]:
    """Build a character classifier from tiktoken's Unicode tables, which may predate Python's.

    An encoding whose pattern is a single character class emits tokens only for characters in that
    class, so it serves as a membership test.
    """
    ranks = {bytes([byte]): byte for byte in range(256)}
    encodings = {
        kind: tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s"))
    }

    def classify_char(character: str) -> int:
        kinds = (
            kind
            for kind, encoding in encodings.items()
            if encoding.encode_ordinary(character)
        )
        return next(kinds, OTHER)

    return classify_char


def read_tokenizer_file(path: str) -> Vocabulary:
    """Load a byte-level ``.json`` file. Added tokens are matched in text, as in ``tokenizers``."""
    config = json.loads(Path(path).read_bytes())
    splitter = build_pretokenizer(config)
    model = config["model"]
    byte_decoder = _build_byte_alphabet()

    def to_bytes(token: str) -> bytes:
        return token.translate(byte_decoder).encode("latin-1")

    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ids = {
        to_bytes(token): token_id
        for token, token_id in model["vocab"].items()
        if token not in added_tokens
    }
    ids |= {token.encode(): token_id for token, token_id in added_tokens.items()}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = {
        (to_bytes(left), to_bytes(right)): rank
        for rank, (left, right) in enumerate(pairs)
    }
    whole_tokens = list(ids) if model.get("ignore_merges") else splitter.special
    return Vocabulary(ids, merges, whole_tokens, splitter)


def build_pretokenizer(config: dict) -> Pretokenizer:
    """Build the pre-tokenizer for a tokenizer config. Only plain byte-level BPE is supported."""
    pretokenizer_config = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        (pretokenizer_config.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or config["normalizer"]
        or pretokenizer_config["add_prefix_space"]
        or not pretokenizer_config.get("use_regex", True)
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalising or stripping is supported"
        )
    return Pretokenizer(
        [token["content"].encode() for token in added_tokens],
        _classify_char_with_tokenizers,
    )


def _classify_char_with_tokenizers(character: str) -> int:
    """Classify a character using the Unicode tables of the ``tokenizers`` library.

    A character has the same class as the probe character it forms a single pre-token with.
    """
    pretokenizer = ByteLevel(add_prefix_space=False)
    for probe, kind in (("a", LETTER), ("1", NUMBER), ("!", OTHER)):
        if len(pretokenizer.pre_tokenize_str(probe + character)) == 1:
            return kind
    return SPACE


def _build_byte_alphabet() -> dict[int, int]:
    """Build the translation table from byte-level BPE code points back to bytes.

    Tokenizer files store visible Latin-1 bytes as is and remap the rest, in order, from U+0100.
    """
    remapped_bytes = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(enumerate(remapped_bytes, start=0x100))

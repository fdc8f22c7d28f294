import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hazeline.llm import bpe, queries
from hazeline.llm.pretokens import PRETOKEN_PATTERN, Pretokenizer
from hazeline.llm.vocabulary import read_rank_file, read_tokenizer_file
from tests.llm.corpora import as_texts

FRAGMENTS = [
    *"'''   \n\t\r\x1c\x85\xa0\N{EM SPACE}stdmS19²!.é日🙂\0",
    *("re", "ve", "ll", "the", "<|endoftext|>", "<|endof", "text|>"),
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
UNICODE_TEXT = st.text(st.characters(exclude_categories=("Cs",)), max_size=20)
TEXTS = st.lists(EDGE_CASE_TEXT | UNICODE_TEXT, min_size=1, max_size=6)
LONG_RUNS = [
    "".join(random.Random(length).choices(alphabet, k=length))
    for length in (63, 300, 1024, 1025, 20_000)
    for alphabet in ("a", " ", "ehrt", "=-", "日本語")
]


@pytest.fixture(scope="module")
def ranked():
    return read_rank_file(queries.tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def encoding():
    path = Path(queries.tokenizer_path(queries.RANK_FILE))
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encoded(texts, vocabulary):
    ids, offsets = bpe.encode_texts(as_texts(texts), vocabulary)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_pretokenizer_matches_regex_pattern(texts):
    split = Pretokenizer().split(as_texts(texts))
    pretokens = [
        pretoken.decode()
        for pretoken in split.distinct.take(split.positions).to_pylist()
    ]
    actual = [
        pretokens[start:stop] for start, stop in zip(split.offsets, split.offsets[1:])
    ]
    assert actual == [regex.findall(PRETOKEN_PATTERN, text) for text in texts]


def test_splitting_matches_tiktoken_for_recent_unicode_letters(ranked, encoding):
    # A contraction is split off after a letter or a number, but not after any other character.
    code_points = [*range(0x80, 0xD800), *range(0xE000, 0x34000)]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert encoded(texts, ranked) == list(map(encoding.encode_ordinary, texts))


def test_matrix_and_heap_merges_match_tiktoken_for_long_pretokens(ranked, encoding):
    assert encoded(LONG_RUNS, ranked) == list(map(encoding.encode_ordinary, LONG_RUNS))


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_file(queries.tokenizer_path("word_bpe_49k.json"))


def test_invalid_utf8_is_encoded_as_replacement_character(spark, ranked):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    decoded = bpe.decode(bpe.encode(invalid_df, ranked), ranked).first().decoded
    assert decoded.decode() == "a\N{REPLACEMENT CHARACTER}b"

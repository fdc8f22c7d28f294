import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id

from hazeline.llm import packing, queries
from hazeline.llm.packing import (
    PackingLimits,
    assemble_sequences,
    pack_examples,
    assemble_padded_sequences,
    bin_pack_pieces,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted_rows,
    stored,
)


def group_pieces(pieces, key, order):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order]):
        assert piece[order] == sum(previous.length for previous in groups[piece[key]])
        groups[piece[key]].append(piece)
    return groups


def check_padding_ratio(pieces, limits=PackingLimits()):
    """Assert that each sequence is contiguous and within limits, and return the padding ratio."""
    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    for sequence in sequences:
        assert sum(piece.length for piece in sequence) <= limits.tokens
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
        assert len(sequence) <= limits.segments
    return 1 - sum(piece.length for piece in pieces) / (len(sequences) * limits.tokens)


def unpack_token_ids(pieces):
    return np.frombuffer(b"".join(piece.token_ids for piece in pieces), "<u4").tolist()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 20), st.integers(0, 9))),
    st.none() | st.integers(0, 3),
)
def test_every_token_is_packed_once_within_limits(example_sizes, max_gap):
    lengths, loss_tokens = np.array(example_sizes, np.int64).reshape(-1, 2).T
    loss_tokens = np.minimum(loss_tokens, lengths)
    example_ids, _, piece_lengths, piece_loss_tokens, sequence_ids, _ = bin_pack_pieces(
        lengths, loss_tokens, PackingLimits(20, 3, 9, max_gap)
    ).T
    assert np.array_equal(np.bincount(example_ids, piece_lengths), lengths)
    assert np.array_equal(np.bincount(example_ids, piece_loss_tokens), loss_tokens)
    for usage, limit in ((piece_lengths, 20), (None, 3), (piece_loss_tokens, 9)):
        assert (np.bincount(sequence_ids, usage) <= limit).all()
    assert max_gap is not None or len(example_ids) == len(lengths)


def test_dot_product_heuristic_pairs_complementary_examples():
    lengths = np.full(20, 50)
    loss_tokens = np.repeat([50, 10], 10)
    placements = bin_pack_pieces(lengths, loss_tokens, PackingLimits(100, 4, 60, None))
    assert np.bincount(placements[:, 4], placements[:, 3]).tolist() == [60] * 10


def test_poorly_fitting_pieces_are_split_to_fill_gaps():
    lengths = np.full(200, 1100)
    assert bin_pack_pieces(lengths, lengths, PackingLimits())[-1, 4] + 1 == -(
        -lengths.sum() // 2048
    )


def test_instructions_are_not_split_and_prompts_are_excluded_from_loss(
    spark, vocabulary, tokenizer, monkeypatch
):
    # The prompts and answers are synthetic test data.
    monkeypatch.setattr(packing, "POOL_EXAMPLES", 100)
    answers = {i: generate_text(i, 1, 1 + i % 17) for i in range(300)}
    limits = PackingLimits(256, 5, 128, None)
    prompt = repeat(lit("Why? "), (col("doc_id") % 23).cast("int"))
    examples = documents(spark, answers.items()).withColumn("question", prompt)
    packed_df = pack_examples(examples, vocabulary, 1, limits, prompt="question")
    pieces = packed_df.collect()
    assert len(pieces) == len(answers) and check_padding_ratio(pieces, limits) < 0.3
    for piece in pieces:
        answer_ids = [*tokenizer.encode(answers[piece.doc_id]).ids, 1]
        assert (
            unpack_token_ids([piece])
            == tokenizer.encode("Why? " * (piece.doc_id % 23)).ids + answer_ids
        )
        assert piece.loss_tokens == len(answer_ids)
    expected = {
        key: unpack_token_ids(group)
        for key, group in group_pieces(pieces, "sequence_id", "offset").items()
    }
    sequences = assemble_sequences(packed_df).collect()
    assert {row.sequence_id: unpack_token_ids([row]) for row in sequences} == expected
    repacked_df = pack_examples(
        examples.repartition(7), vocabulary, 1, limits, prompt="question"
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(packed_df)


def test_padded_sequences_have_fixed_length_and_mask_prompts_and_padding(
    spark, vocabulary, tokenizer
):
    # The prompt and answers are synthetic test data.
    limits = PackingLimits(12, 4, 12, None)
    examples = documents(spark, [(1, "a b c"), (2, "d")]).withColumn(
        "question", lit("Why?")
    )
    pieces = pack_examples(examples, vocabulary, 1, limits, prompt="question")
    (sequence,) = assemble_padded_sequences(pieces, 50256, limits).collect()
    prompt_ids, long_ids, short_ids = (
        tokenizer.encode(text).ids for text in ("Why?", "a b c", "d")
    )
    assert unpack_token_ids([sequence]) == [
        *prompt_ids,
        *long_ids,
        1,
        *prompt_ids,
        *short_ids,
        1,
        50256,
        50256,
    ]
    assert list(sequence.loss_mask) == [0, 0, 1, 1, 1, 1, 0, 0, 1, 1, 0, 0]


def test_packing_with_duplicate_ids_is_independent_of_row_order(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_EXAMPLES", 20)
    rows = [(i % 7 or None, generate_text(i % 90, 1 + i % 5)) for i in range(200)]
    docs = documents(spark, rows)
    input_dfs = docs, docs.repartition(2).sortWithinPartitions(desc("text"))
    first, second = (
        collect_sorted_rows(pack_examples(df, vocabulary, 1)) for df in input_dfs
    )
    assert first == second


def test_duplicate_rows_do_not_cause_partition_skew(
    spark, vocabulary, at_scale, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_EXAMPLES", 100)
    packed_df = pack_examples(
        documents(spark, [(1, generate_text(1, 2))] * 3000), vocabulary, 1
    )
    pieces = packed_df.withColumn("task", spark_partition_id()).collect()
    assert sum(piece.length for piece in pieces) == 3000 * pieces[0].doc_tokens
    assert max(Counter(piece.task for piece in pieces).values()) < len(pieces) / 3


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "none"])
def test_preserves_all_tokens_for_edge_case_and_empty_input(
    spark, vocabulary, tokenizer, rows
):
    pieces = pack_examples(documents(spark, rows), vocabulary, 1).collect()
    assert not pieces or check_padding_ratio(pieces) < 0.01
    token_counts = Counter(
        (piece.doc_id, token) for piece in pieces for token in unpack_token_ids([piece])
    )
    assert token_counts == Counter(
        (doc_id, token)
        for doc_id, text in rows
        for token in [*tokenizer.encode(text or "").ids, 1]
    )


def test_query_packs_every_document_with_low_padding(spark, corpus_folder, tokenizer):
    pieces = queries.packed_pieces(spark, corpus_folder).collect()
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    assert check_padding_ratio(pieces) < 0.005
    for doc_id, text in stored(corpus_folder, "documents", "doc_id", "text"):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert sum(piece.length for piece in pieces_by_doc[doc_id]) == len(token_ids)
        for piece in pieces_by_doc[doc_id]:
            piece_token_ids = token_ids[piece.start : piece.start + piece.length]
            assert (piece.doc_tokens, piece.ids_crc32) == (
                len(token_ids),
                zlib.crc32(piece_token_ids.tobytes()),
            )

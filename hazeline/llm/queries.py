"""Predefined queries that each apply one operator to a full table with production settings.

Each takes a Spark session and the directory containing the ``documents``, ``embeddings``, ``pages``
and ``labels`` tables. Vocabulary files are read from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from hazeline.llm import bpe
from hazeline.llm.embedding_dedup import near_duplicate_vectors
from hazeline.llm.main_text import extract_main_text
from hazeline.llm.minhash_dedup import SimilarityConfig, near_duplicate_documents
from hazeline.llm.packing import pack_examples
from hazeline.llm.quality_classifier import fit_quality_model, score_quality
from hazeline.llm.quality_rules import apply_quality_rules, fit_log_ratios
from hazeline.llm.sentence_dedup import remove_repeated_sentences
from hazeline.llm.suffix_dedup import remove_repeated_bytes
from hazeline.llm.vocabulary import read_rank_file, read_tokenizer_file

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
TOKEN_LIMIT = 512
MIN_QUALITY_SCORE = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file, which only needs to be readable on the driver."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labeled as good, excluding the holdout set."""
    labels = table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~is_held_out()).select("doc_id")


def piece_digests(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each packed piece's position, a checksum of its token ids, and ``extra_columns``."""
    return pieces.select(
        *("doc_id", "start", "length"),
        crc32("token_ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "loss_tokens", *extra_columns),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and cluster at a cosine similarity threshold of 0.9."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"), 0.9)


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, log-likelihood ratio and filter result."""
    docs = _read_texts(spark, data_dir)
    results = apply_quality_rules(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    )
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "log_ratio"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return removal counts and a digest of the rest."""
    remaining = coalesce("remaining", lit(b""))
    return remove_repeated_bytes(_read_texts(spark, data_dir), 400).select(
        "doc_id",
        (length(remaining) + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2(remaining, 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = read_rank_file(tokenizer_path(RANK_FILE, tokenizer_dir))
    encoded = bpe.encode(_read_texts(spark, data_dir), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        *("doc_id", "n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.85 on three-word shingles."""
    return near_duplicate_documents(
        _read_texts(spark, data_dir), SimilarityConfig(3, 0.85)
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of sentences and return the remaining text with removal counts."""
    return remove_repeated_sentences(_read_texts(spark, data_dir)).select(
        "doc_id", "text", "n_removed", size("removed").cast("long").alias("n_spans")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained without the held-out labels."""
    docs = _read_texts(spark, data_dir)
    return score_quality(
        docs, fit_quality_model(docs, read_trusted_ids(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    vocabulary = read_tokenizer_file(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return piece_digests(
        pack_examples(_read_texts(spark, data_dir), vocabulary, EOS_TOKEN_ID)
    )

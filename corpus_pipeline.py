"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory, from which
the two filter stages read ``labels``. All stages except the last return only the columns of
``documents``. See each stage's operator for how it handles null, empty, very long and duplicate
rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from hazeline.llm import queries
from hazeline.llm.minhash_dedup import SimilarityConfig, drop_near_duplicates
from hazeline.llm.packing import pack_examples
from hazeline.llm.quality_classifier import fit_quality_model, score_quality
from hazeline.llm.quality_rules import apply_quality_rules, fit_log_ratios
from hazeline.llm.sentence_dedup import remove_repeated_sentences
from hazeline.llm.staging import materialize
from hazeline.llm.vocabulary import read_tokenizer_file

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_likely_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and trusted ids, then drop low-scoring rows."""
    model = fit_quality_model(docs, queries.read_trusted_ids(spark, sf_dir))
    scored_df = score_quality(docs, model)
    return scored_df.filter(col("score") >= queries.MIN_QUALITY_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or have a low trusted-text likelihood ratio."""
    log_ratios = fit_log_ratios(docs, queries.read_trusted_ids(spark, sf_dir))
    return (
        apply_quality_rules(docs, log_ratios).filter("kept").select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the lowest id."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(5, 0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate sentence spans and drop documents that become empty as a result."""
    deduped_df = remove_repeated_sentences(docs.select(*DOCUMENT_COLUMNS))
    is_modified = col("n_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    filtered_df = deduped_df.filter(~is_modified | (col("text") != ""))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; return each segment's token ids and checksum."""
    vocabulary = read_tokenizer_file(queries.tokenizer_path(queries.TOKENIZER_FILE))
    return queries.piece_digests(
        pack_examples(docs, vocabulary, queries.EOS_TOKEN_ID), "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_likely_good),
    ("quality_rules", keep_within_rules),
    ("minhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    df = queries.table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        df = materialize(apply_stage(spark, df, sf_dir))
    return df

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from hazeline.llm.staging import materialize
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_colliding_columns,
)


def land(spark, folder, rows):
    extra_columns = {"lang": lit("en"), "source": lit(None).cast("string")}
    docs = documents(spark, rows).withColumns(
        {**extra_columns, "n_chars": length("text").cast("long")}
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.range(min(len(rows), 150)).select(col("id").alias("doc_id"))
    labels.withColumn("quality", lit(1)).write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, tokenizer):
    clean = {i: generate_text(i, 8 + i % 20) for i in range(400)}
    # Synthetic cases: low-quality text, a too-short document, duplicates and a repeated passage.
    low_quality = {
        i: generate_text(i, 9).replace(" ", " ### ") for i in range(500, 560)
    }
    too_short = {600: generate_text(600, 3)}
    duplicates = {700: clean[19], 701: clean[39] + " More."}
    overlapping = {
        800: f"{generate_text(800, 12)}\n{generate_text(59, 7)}",
        801: generate_text(79, 7),
    }
    docs = land(
        spark,
        tmp_path,
        [*(clean | low_quality | too_short | duplicates | overlapping).items()],
    )

    expected_ids = {row.doc_id for row in docs.collect()}
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, (low_quality, too_short, duplicates, {801})
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        output_rows = docs.collect()
        assert sorted(row.doc_id for row in output_rows) == sorted(
            expected_ids := expected_ids - set(removed_ids)
        )
        docs = with_colliding_columns(docs)
    assert {row.doc_id: row.text for row in output_rows} == clean | {
        800: generate_text(800, 12)
    }
    assert all(row.n_chars == len(row.text) for row in output_rows)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    expected_tokens = sum(len(tokenizer.encode(row.text)) + 1 for row in output_rows)
    assert pieces.agg(F.sum("length")).first()[0] == expected_tokens


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "none"])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    clean = [(i, generate_text(i, 9)) for i in range(10 * len(rows))]
    land(spark, tmp_path, [*rows, *clean])
    first_pieces = (
        corpus_pipeline.run(spark, str(tmp_path)).filter(col("start") == 0).collect()
    )
    expected_ids = [*range(len(clean)), 2**62, None, 9001, 9002, 9002] if rows else []
    assert sorted((row.doc_id for row in first_pieces), key=repr) == sorted(
        expected_ids, key=repr
    )

"""Synthetic documents and the edge cases that every operator must handle."""

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazeline.llm.texts import Texts
from hazeline.session import create_small_df

Document = tuple[int | None, str | None]

COLLIDING_COLUMN_NAMES = (
    *(
        "size",
        "key",
        "rank",
        "salt",
        "family",
        "digest",
        "trusted",
        "findings",
        "carried",
        "pool",
    ),
    *(
        "kept",
        "Score",
        "n_words",
        "n_tokens",
        "n_removed",
        "token_ids",
        "component_id",
        "a.b",
    ),
)
SYLLABLES = "ka lo mi ne su ra te vo pi da gü ré ño".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, num_sentences: int, length: int = 10) -> str:
    all_words = words(seed, num_sentences * length)
    sentences = (
        " ".join(all_words[i : i + length]) for i in range(0, len(all_words), length)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_documents() -> list[Document]:
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\v\f "),
        (-2, "one"),
        (-1, "日本語\N{IDEOGRAPHIC SPACE}🙂 \0 it's <|endoftext|>"),
        (2**62, generate_text(900, 20_000)),
        (None, generate_text(901, 9)),
        (None, None),
        (9001, generate_text(902, 9)),
        (9001, generate_text(902, 9)),
        (9002, generate_text(903, 9)),
        (9002, generate_text(904, 9)),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("clash").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with operator columns."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return with_colliding_columns(
        create_small_df(spark, "doc_id long, text string", records).repartition(3)
    )


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return list(zip(*table.to_pydict().values()))


def as_texts(values: Sequence[str | bytes | None]) -> Texts:
    return Texts.of(pa.array(values, pa.binary()))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def find_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to the minimum node in its connected component by merging sets."""
    components = {}
    for src, dst in edges:
        if components.setdefault(src, {src}) is not components.setdefault(dst, {dst}):
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

"""Cutting ranges of bytes out of the texts in which a global search has found them."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.llm.arrays import segment_sums, parent_indices
from hazeline.llm.texts import (
    Texts,
    quoted_columns_except,
    to_record_batch,
    text_chunks,
)

# What leads a finding back to its text, even where an id is null or is used for several texts.
DOC_KEY = ("rank", "variant")
DOC_KEY_SCHEMA = "rank long, variant long"

_LAST_RANK = 2**63 - 1
_RANGE_COLUMNS = ("start", "stop")
_RESULT_SCHEMA = (
    "removed array<struct<start long, stop long>>, n_removed long, remaining binary"
)

JoinParts = Callable[[list[bytes]], bytes]


def with_doc_key(docs: DataFrame) -> DataFrame:
    """The ``ADDRESS``, the bytes of ``text``, and the other columns wrapped up as ``carried``.

    Rows without an id rank last.
    """
    carried = quoted_columns_except(
        docs, ["text", *StructType.fromDDL(_RESULT_SCHEMA).names]
    )
    return docs.select(
        F.struct(*carried).alias("carried"),
        coalesce(col("doc_id").cast("long"), lit(_LAST_RANK)).alias("rank"),
        xxhash64("text").alias("variant"),
        col("text").cast("binary").alias("text"),
    )


def group_matches_by_doc(findings: DataFrame) -> DataFrame:
    """One row per ``ADDRESS`` with the list of its ``findings``, which can't outgrow the text."""
    finding = F.struct(*findings.drop(*DOC_KEY).columns)
    return findings.groupBy(*DOC_KEY).agg(collect_set(finding).alias("findings"))


def flatten_matches(rows: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
    """The row of every finding in a batch, and the findings themselves."""
    lists = rows["findings"]
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))
    return row, pa.RecordBatch.from_struct_array(lists.flatten())


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges, as ordered ranges that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap = np.ones(len(starts) + 1, bool)
    gap[1:-1] = starts[1:] > ends[:-1]
    return starts[gap[:-1]], ends[gap[1:]]


def _remove_batch_ranges(
    rows: pa.RecordBatch, texts: Texts, rejoin: JoinParts
) -> Sequence:
    row, found = flatten_matches(rows)
    # One spare position after each text keeps the ranges of neighbours from merging.
    origins = texts.offsets + np.arange(len(texts) + 1)
    starts, stops = _merge_ranges(
        *(found[end].to_numpy() + origins[row] for end in _RANGE_COLUMNS)
    )
    offsets = np.searchsorted(starts, origins)
    owner = parent_indices(offsets)
    starts = starts - origins[owner]
    stops = stops - origins[owner]
    remaining = rows["text"].to_pylist()
    for index in np.unique(owner):
        own, text = slice(offsets[index], offsets[index + 1]), remaining[index]
        kept = zip([0, *stops[own]], [*starts[own], len(text)])
        remaining[index] = rejoin([text[start:stop] for start, stop in kept])
    removed = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, stops], _RANGE_COLUMNS)
    )
    return removed, segment_sums(stops - starts, offsets), remaining


def remove_ranges(
    texts: DataFrame, ranges: DataFrame, rejoin: JoinParts = b"".join
) -> DataFrame:
    """Cut the ``ranges`` (an address, ``start`` and ``stop``) out of addressed ``texts``.

    Returns the carried columns, the maximal ``removed`` ranges in order, their bytes as
    ``n_removed``, and ``remaining``, which ``rejoin`` makes from the parts around them. A text
    without ranges remains as it is, null included.
    """
    struct = StructType.fromDDL(_RESULT_SCHEMA)
    schema = to_arrow_schema(struct)

    @arrow_udf(struct)
    def cut_ranges(text: pa.Array, findings: pa.Array) -> pa.Array:
        chunks = text_chunks(pa.record_batch({"text": text, "findings": findings}))
        parts = (
            to_record_batch(_remove_batch_ranges(*chunk, rejoin), schema)
            for chunk in chunks
        )
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    # The ranges grow in step with the corpus, so they are joined the same way at every size.
    lists = group_matches_by_doc(ranges.select(*DOC_KEY, *_RANGE_COLUMNS)).hint("merge")
    joined = texts.join(lists, list(DOC_KEY), "left")
    return joined.select("carried.*", inline(array(cut_ranges("text", "findings"))))

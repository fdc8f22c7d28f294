"""Texts stored in a contiguous byte buffer, and helpers for processing text columns with NumPy."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.llm.arrays import hash_ranges, split_into_chunks

# Bytes of text a task processes at a time, independent of Spark's batch size.
CHUNK_BYTES = 1 << 20

WHITESPACE = b" \t\n\v\f\r"
IS_WORD_BYTE = bytes(byte not in WHITESPACE for byte in range(256))


@dataclass(frozen=True)
class Spans:
    """Sorted, non-empty ranges of ``data``. Text ``i``'s spans begin at index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        return hash_ranges(self.data, self.starts, self.ends, seed)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the spans, assigning one integer code per distinct byte string."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        spans = (
            Texts(self.data, boundaries)
            .to_arrow()
            .take(np.arange(0, len(boundaries) - 1, 2))
        )
        return spans.dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Texts:
    """A ragged array of bytes."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty texts."""
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        values = values.cast(pa.large_binary())
        if values.null_count:
            values = values.fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def packed(cls, values: np.ndarray, offsets: np.ndarray | None = None) -> "Texts":
        """Build from the raw bytes of each item of a ragged array, or of each row of a matrix."""
        if offsets is None:
            offsets = np.arange(len(values) + 1) * values.shape[1]
        return cls(values.ravel().view(np.uint8), offsets * values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slice(self, start: int, stop: int) -> "Texts":
        offsets = self.offsets[start : stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(bytearray(self.data).translate(table), np.uint8)

    def runs(self, byte_classes: np.ndarray) -> Spans:
        """Return the maximal runs of bytes of the same class in each text, skipping class 0."""
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[nonzero_runs]
        return Spans(
            self.data,
            starts,
            boundaries[nonzero_runs + 1],
            np.searchsorted(starts, self.offsets),
        )

    def words(self) -> Spans:
        """Split each text into words on ASCII whitespace."""
        return self.runs(self.translated(IS_WORD_BYTE))


def text_chunks(
    batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES
) -> list[tuple[pa.RecordBatch, Texts]]:
    """Split ``batch`` into (slice, texts) pairs with about ``size`` bytes of ``column`` each."""
    texts = Texts.of(batch[column])
    return [
        (batch.slice(start, stop - start), texts.slice(start, stop))
        for start, stop in split_into_chunks(texts.offsets, size)
    ]


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Convert lists, NumPy arrays, Arrow arrays or ``Texts`` to a record batch with ``schema``."""
    arrays = [
        values.to_arrow() if isinstance(values, Texts) else values for values in columns
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_text_columns(
    df: DataFrame,
    text: Column,
    func: Callable[[Texts], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``func`` to the bytes of ``text``.

    ``func`` receives complete texts in chunks of bounded size, with nulls as empty texts.
    Existing columns with the same names are replaced.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def text_columns(values: pa.Array) -> pa.Array:
        texts = Texts.of(values)
        chunk_results = [
            to_record_batch(
                func(texts.slice(start, stop)), arrow_schema
            ).to_struct_array()
            for start, stop in split_into_chunks(texts.offsets, chunk_bytes)
        ]
        return pa.concat_arrays(chunk_results)

    # Unlike a projection, a generator isn't re-evaluated by a downstream filter on its columns.
    new_columns = inline(array(text_columns(text.cast("binary"))))
    return df.select(*quoted_columns_except(df, spark_schema.names), new_columns)


def quoted_columns_except(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the backtick-quoted column names of ``df``, omitting the lowercase ``excluded``."""
    included = (name for name in df.columns if name.lower() not in excluded)
    return ["`" + name.replace("`", "``") + "`" for name in included]

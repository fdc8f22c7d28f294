"""Helpers for running DuckDB reference queries and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.queries.statements import render_statement
from hazeline.sources.tables import SCHEMAS


def expected(query_name: str, data_dir: str) -> pa.Table:
    """Run the named query in DuckDB against the tables in ``data_dir`` and return the result."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(render_statement(query_name)))


def assert_same_rows(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows. Floats are compared with a tolerance; nulls must match."""
    actual, reference = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, reference)
    )
    assert actual.column_names == reference.column_names
    assert actual.num_rows == reference.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, reference = actual.sort_by(sort_keys), reference.sort_by(sort_keys)
    for field, actual_col, reference_col in zip(
        actual.schema, actual.columns, reference.columns
    ):
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                reference_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.drop_null(),
                reference_col.drop_null(),
                1e-9,
                1e-9,
                False,
                field.name,
            )
        else:
            assert actual_col.to_pylist() == reference_col.to_pylist(), field.name

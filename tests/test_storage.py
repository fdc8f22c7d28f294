from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from hazeline.session import create_small_df
from hazeline.storage.scratch import (
    create_scratch_dir,
    scratch_scope,
    ensure_checkpoint_dir,
)
from hazeline.storage.table import Table, keep_latest_by
from tests.building import at, collect_sorted_rows

SCHEMA = "id int, ts timestamp_ntz"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    schema = StructType.fromDDL(SCHEMA)
    partition_exprs = {"on_date": "to_date(ts)"}
    return Table(
        spark, str(tmp_path / "table"), schema, partition_exprs, keep_latest_by("id")
    )


def make_dated_df(spark, day_by_id: dict):
    return create_small_df(
        spark, SCHEMA, [{"id": n, "ts": at(days=d)} for n, d in day_by_id.items()]
    )


def ids(df) -> list:
    return [n for (n,) in collect_sorted_rows(df, "id")]


def test_upsert_is_append_only_and_read_returns_latest_row(spark, table):
    table.append(make_dated_df(spark, {1: 0, 2: 1}))
    before_df = table.read()
    table.append(make_dated_df(spark, {2: 1.25, 3: 2}))
    assert collect_sorted_rows(table.read(), "id", "ts") == [
        (1, at()),
        (2, at(days=1.25)),
        (3, at(days=2)),
    ]
    assert set(before_df.inputFiles()) < set(table.read().inputFiles())
    assert ids(before_df) == [1, 2]
    assert ids(spark.read.parquet(table.path)) == [1, 2, 2, 3]
    assert ids(table.read(table.partitions_of(make_dated_df(spark, {9: 1})))) == [2]


def test_replace_with_empty_df_clears_table_and_allows_appends(spark, table):
    table.append(make_dated_df(spark, {1: 0, 2: 1}))
    table.replace(make_dated_df(spark, {}))
    assert ids(table.read()) == []
    table.append(make_dated_df(spark, {3: 0}))
    assert ids(table.read()) == [3]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(make_dated_df(spark, {1: 0}))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("id", raise_error("lost").cast("int")))
    assert ids(table.read()) == [1]


def test_append_new_skips_existing_keys_including_null(spark, table):
    table.append_new(make_dated_df(spark, {None: 0, 1: 0}), ["id"])
    table.append_new(make_dated_df(spark, {None: 0, 1: 0, 2: 0}), ["id"])
    assert ids(table.written()) == [None, 1, 2]


def test_scratch_scope_removes_only_dirs_created_inside_it(spark):
    outer_dir = create_scratch_dir(spark)
    with scratch_scope():
        scoped_dir = create_scratch_dir(spark)
    assert scoped_dir.startswith(ensure_checkpoint_dir(spark))
    assert [Path(urlparse(uri).path).exists() for uri in (outer_dir, scoped_dir)] == [
        True,
        False,
    ]


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))

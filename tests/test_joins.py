"""Test that joins spread a skewed key across tasks when the lookup is too large to broadcast."""

import pytest
from pyspark.sql.functions import spark_partition_id

from hazeline.operators.joins import skew_aware_join
from hazeline.operators.ordered import BLOCK_ROWS_SETTING
from hazeline.queries.catalogue import QUERIES
from tests.building import collect_sorted_rows
from tests.comparing import assert_same_rows, expected


def test_skewed_key_is_spread_across_partitions_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BLOCK_ROWS_SETTING, "100")
    skewed_df = session.range(9000).selectExpr(
        "id", "nullif(greatest(id, 5999), 8999) as key"
    )
    lookup_df = session.range(7000).selectExpr("id as key", "2 * id as twice")
    joined_df = skew_aware_join(skewed_df, lookup_df, ["key"], "id")
    expected_rows = [(n, 2 * max(n, 5999) if n < 7000 else None) for n in range(9000)]
    assert sorted(collect_sorted_rows(joined_df, "id", "twice")) == expected_rows
    partition_sizes = (
        joined_df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
    )
    assert max(partition_sizes.field("counts").to_pylist()) < 2000


def test_small_lookup_table_avoids_eager_scan_of_left_side(spark):
    unreadable_df = spark.range(10).selectExpr(
        "id", "cast(raise_error('read') as long) as key"
    )
    joined_df = skew_aware_join(
        unreadable_df, spark.range(5).toDF("key"), ["key"], "id"
    )
    assert joined_df.columns == ["key", "id"]


@pytest.mark.parametrize(
    "name", ["feature_rows", "feed_readings", "source_fallback", "median_impute"]
)
def test_skew_handling_preserves_query_results(
    spark, awkward_folder, large_tables, small_blocks, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward_folder), expected(name, awkward_folder)
    )

"""Test that splitting large groups into blocks or bands does not change results."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count_if, lag, lit, row_number

from hazeline.columns import VALUE_COLUMNS, build_schema_fragment
from hazeline.operators.cooldown import apply_cooldown
from hazeline.operators.encoding import MAX_INLINE_LEVELS, one_hot_encode
from hazeline.operators.ordered import BLOCK_ROWS_SETTING, OrderedGroups
from hazeline.operators.quantiles import (
    compute_column_quantiles,
    compute_quantiles_by_rank,
    compute_station_quantiles,
)
from hazeline.queries import exploration, inputs
from hazeline.session import create_small_df
from tests.building import at, collect_sorted_rows
from tests.by_hand import expected_fired_ids

COOLDOWN = timedelta(hours=6)


@pytest.fixture(scope="module")
def series() -> pd.DataFrame:
    """Build a large group with long null runs, an all-null group, and groups too small to split."""
    group_sizes = {0: 4000, 1: 500, 2: 64, 3: 20, 4: 1}
    row_keys = [(k, n) for k, size in group_sizes.items() for n in range(size)]
    pdf = pd.DataFrame(row_keys, columns=["k", "n"])
    null_mask = (pdf.n < 3) | (pdf.k == 1) | ((pdf.k == 0) & (pdf.n // 350 % 3 == 0))
    return pdf.assign(value=np.random.default_rng(1).normal(size=len(pdf))).mask(
        pd.DataFrame({"k": False, "n": False, "value": null_mask})
    )


@pytest.fixture
def frame(spark, series, small_blocks):
    rows = (
        series.sample(frac=1, random_state=1).replace({np.nan: None}).to_dict("records")
    )
    return create_small_df(spark, "k long, n long, value double", rows)


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.orderBy("k", "n").toArrow().to_pandas()


def test_look_back_spans_blocks_with_bounded_window_partitions(frame, series):
    def build_window_columns(window):
        return {
            "earlier": lag("value", 24).over(window),
            "place": row_number().over(window),
        }

    result = to_sorted_pandas(
        OrderedGroups(frame, ["k"], ["n"]).look_back(24, build_window_columns)
    )
    np.testing.assert_array_equal(result.earlier, series.groupby("k").value.shift(24))
    assert result.place.max() < 200


def test_positions_are_consecutive_across_blocks(frame, series):
    result = to_sorted_pandas(OrderedGroups(frame, ["k"], ["n"]).positions())
    np.testing.assert_array_equal(result.rows_before, series.n)
    np.testing.assert_array_equal(
        result.rows_in_group, series.groupby("k").n.transform("size")
    )


def test_group_can_be_split_into_tens_of_thousands_of_blocks(spark, small_blocks):
    df = spark.range(2_000_000).withColumn("k", lit(1))
    positions_df = OrderedGroups(df, ["k"], ["id"]).positions()
    assert positions_df.agg(count_if(col("rows_before") == col("id"))).first() == (
        2_000_000,
    )


def test_fill_handles_all_null_blocks_and_unsplit_groups(frame, series):
    result = to_sorted_pandas(OrderedGroups(frame, ["k"], ["n"]).fill(["value"]))
    expected = series.groupby("k").value.transform(
        lambda values: values.ffill().bfill()
    )
    np.testing.assert_array_equal(result.value, expected)


def test_quantiles_of_distinct_values_are_exact(frame, series):
    levels = {"low": 0.0, "odd": 0.37, "high": 1.0}
    result = collect_sorted_rows(
        compute_quantiles_by_rank(frame, ["k"], levels), "k", *levels
    )
    expected = (
        series.dropna().groupby("k").value.quantile(list(levels.values())).unstack()
    )
    np.testing.assert_allclose(result, expected.reset_index(), rtol=1e-12)


def test_station_quantiles_are_exact_for_small_and_large_groups(frame, series):
    levels = {"odd": 0.37, "high": 1.0}
    quantiles_df = compute_station_quantiles(
        frame.withColumnRenamed("k", "station_id"), ["n", "value"], levels
    )
    melted_pdf = series.rename(columns={"n": 0, "value": 1}).melt("k").dropna()
    expected = (
        melted_pdf.groupby(["k", "variable"])
        .value.quantile(list(levels.values()))
        .unstack()
    )
    result = collect_sorted_rows(quantiles_df, "station_id", "column_no", *levels)
    np.testing.assert_allclose(result, expected.reset_index(), rtol=1e-12)


@pytest.mark.parametrize("rank_error", [0, 0.01])
def test_column_quantiles_handle_extreme_magnitudes(spark, rank_error):
    noise = np.random.default_rng(2).normal(size=3000)
    pdf = pd.DataFrame(
        {
            "plain": np.where(noise > 1, np.nan, 50 * noise),
            "tied": noise.round(),
            "tiny": 1e-300 * noise,
            "huge": -(10.0 ** (60 * noise)),
            "adjacent": 1013 + np.spacing(1013.0) * (100 * noise).round(),
            "empty": np.nan,
        }
    )
    rows = pdf.replace({np.nan: None}).to_dict("records")
    rows += [dict.fromkeys(pdf, non_finite) for non_finite in (np.nan, -np.inf)]
    df = create_small_df(spark, build_schema_fragment(tuple(pdf), "double"), rows)
    levels = {"low": 0.0, "odd": 0.37, "median": 0.5, "high": 1.0}
    result = compute_column_quantiles(df, list(pdf), levels, rank_error)
    assert set(result) == set(pdf) - {"empty"}
    for name, (count, quantiles) in result.items():
        values = pdf[name].dropna()
        assert count == len(values)
        assert (quantiles["low"], quantiles["high"]) == (values.min(), values.max())
        for label in ("odd", "median"):
            lower, upper = values.quantile(
                [levels[label] - rank_error, levels[label] + rank_error]
            )
            assert (
                lower - 1e-15 * abs(lower)
                <= quantiles[label]
                <= upper + 1e-15 * abs(upper)
            )


def test_new_highs_use_running_max_across_blocks(frame, series):
    result = to_sorted_pandas(
        OrderedGroups(frame.dropna(), ["k"], ["n"]).new_highs("value")
    )
    expected = series[series.value == series.groupby("k").value.cummax()]
    np.testing.assert_array_equal(result, expected)


def test_approximate_quartiles_stay_within_rank_error(spark, sample_folder):
    readings_pdf = inputs.readings(spark, sample_folder).toArrow().to_pandas()
    approx_rows = exploration.network_quantiles_approx(spark, sample_folder).collect()
    assert {row.column_name for row in approx_rows} == set(VALUE_COLUMNS)
    for row in approx_rows:
        values = readings_pdf[row.column_name].dropna()
        assert row.value_count == len(values)
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for level, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (values < estimate).sum() <= (level + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (level - 0.001) * len(values) - 1


@pytest.mark.parametrize("level_count", [0, 1, 3, MAX_INLINE_LEVELS + 60])
def test_one_hot_encode_handles_low_and_high_cardinality(
    spark, small_blocks, level_count
):
    levels = [f"level {n:03d}" for n in range(level_count)]
    df = create_small_df(
        spark, "text string", [{"text": text} for text in [None, *levels]]
    )
    assert collect_sorted_rows(one_hot_encode(df, "text"), "text", "indicators") == [
        (text, [int(text == level) for level in levels[1:]]) for text in [None, *levels]
    ]


def make_skewed_events() -> list[tuple]:
    """Generate events for four keys: uniform, bursty, exact six-hour steps, and duplicates."""
    rng = random.Random(3)
    events = [
        *(("steady", at(hours=rng.uniform(0, 40))) for _ in range(4000)),
        *(
            ("bursts", at(hours=rng.choice([0, 6, 12, 19, 25]), seconds=n / 9))
            for n in range(900)
        ),
        *(
            ("steps", at(hours=6 * n, microseconds=offset))
            for n in range(9)
            for offset in (0, n % 3)
        ),
        *(("copies", at(hours=6 * (n % 2), microseconds=n // 299)) for n in range(300)),
    ]
    arrivals = sorted(
        events, key=lambda event: event[1] + timedelta(minutes=rng.expovariate(0.1))
    )
    return [(event_id, key, ts) for event_id, (key, ts) in enumerate(arrivals)]


@pytest.mark.parametrize("block_rows", [10, 400, 10_000])
@pytest.mark.parametrize("order", [["ts", "id"], ["id"]], ids=["by time", "by arrival"])
def test_cooldown_is_exact_for_any_block_size(spark, small_blocks, order, block_rows):
    spark.conf.set(BLOCK_ROWS_SETTING, block_rows)
    events = make_skewed_events()
    rows = [dict(zip(("id", "key", "ts"), event)) for event in events]
    df = create_small_df(spark, "id long, key string, ts timestamp_ntz", rows)
    fired_df = apply_cooldown(df, ["key"], order, COOLDOWN)
    ordered_events = (
        sorted(events, key=lambda event: event[2]) if "ts" in order else events
    )
    assert collect_sorted_rows(fired_df, "id") == [
        (n,) for n in sorted(expected_fired_ids(ordered_events, COOLDOWN))
    ]

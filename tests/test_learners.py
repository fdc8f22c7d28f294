"""Test model training against closed-form solutions, Spark predictions and holdout accuracy."""

from dataclasses import replace
from functools import reduce
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hazeline.columns import FEATURES
from hazeline.ml.matrix import split_at_random
from hazeline.ml.models import MAX_MODELS, load_models
from hazeline.plans.station_models import backtest_stations
from hazeline.queries import explanations, features
from hazeline.session import create_small_df, union_all
from hazeline.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def larger_split(spark, sample_folder):
    matrix = features.training_matrix(
        spark, str(Path(sample_folder).with_name("sf0.01"))
    )
    assert matrix.count() >= 10_000
    return split_at_random(matrix)


def to_feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[list(FEATURES)].to_numpy(float)


def ridge_predictions(train_pdf: pd.DataFrame, eval_pdf: pd.DataFrame) -> np.ndarray:
    """Predict with ridge regression, solved as least squares augmented with penalty rows."""
    x_train = to_feature_matrix(train_pdf)
    non_constant = np.ptp(x_train, axis=0) > 0

    def build_design_matrix(features: np.ndarray) -> np.ndarray:
        scaled = (features - x_train.mean(0))[:, non_constant] / x_train.std(0)[
            non_constant
        ]
        return np.column_stack([np.ones(len(features)), scaled])

    penalty = np.eye(non_constant.sum() + 1)[1:]
    targets = np.concatenate([train_pdf.aqi, np.zeros(len(penalty))])
    weights, *_ = np.linalg.lstsq(
        np.vstack([build_design_matrix(x_train), penalty]), targets
    )
    return build_design_matrix(to_feature_matrix(eval_pdf)) @ weights


def test_random_split_is_uniform_and_independent_of_partitioning(matrix):
    split_df = split_at_random(matrix)
    assert_same_rows(
        split_df, split_at_random(matrix.repartition(7).sortWithinPartitions("aqi"))
    )
    pdf = split_df.toArrow().to_pandas()
    for group_keys in (np.zeros(len(pdf)), pdf.station_id, pdf.ts.dt.date):
        counts = (pdf.side == "test").groupby(group_keys).agg(["sum", "size"])
        assert (
            abs(counts["sum"] - 0.2 * counts["size"]) <= 3 * np.sqrt(counts["size"])
        ).all()


def test_built_in_feature_importances(spark, sample_folder):
    ranked = explanations.feature_importance(spark, sample_folder).toArrow().to_pandas()
    assert len(ranked) == 66 and (ranked.importance >= 0).all()
    assert ranked[ranked.rank_no == 1].feature.str.startswith("aqi_").all()
    np.testing.assert_allclose(
        ranked.groupby("model_name").importance.sum().drop("ridge"), 1
    )


def test_station_backtests_match_closed_form_ridge(warehouse, matrix):
    longest_station_df = matrix.where("station_id = 1001").orderBy("ts")
    boundary_dfs = [
        longest_station_df.limit(size).withColumn("station_id", lit(size))
        for size in (99, 100)
    ]
    matrix = union_all([matrix, *boundary_dfs])
    matrix_pdf = matrix.orderBy("ts").toArrow().to_pandas()
    results = {
        row.station_id: row for row in backtest_stations(warehouse, matrix).collect()
    }
    skipped_ids = {
        row.station_id
        for row in warehouse.station_models.read().where("skipped").collect()
    }
    assert 99 in skipped_ids and 100 in results
    for station_id, rows in matrix_pdf.groupby("station_id"):
        assert (
            (station_id in skipped_ids)
            == (len(rows) < 100)
            == (station_id not in results)
        )
        if station_id in results:
            n_train = 4 * len(rows) // 5
            errors = ridge_predictions(rows[:n_train], rows) - rows.aqi.to_numpy()
            rmse = [
                np.sqrt(np.mean(split_errors**2))
                for split_errors in (errors[:n_train], errors[n_train:])
            ]
            r2 = 1 - rmse[1] ** 2 / rows.aqi[n_train:].var(ddof=0)
            expected = (
                station_id,
                n_train,
                len(rows) - n_train,
                *rmse,
                np.abs(errors[n_train:]).mean(),
                r2,
            )
            assert tuple(results[station_id]) == pytest.approx(expected)


def assert_root_is_the_best_split(model, tree_no, inputs, targets, weights) -> None:
    def compute_gain(left_mask: np.ndarray) -> float:
        return sum(
            (weights * targets)[mask].sum() ** 2 / weights[mask].sum()
            for mask in (left_mask, ~left_mask)
        )

    best_gain = max(
        compute_gain(column <= value)
        for column in inputs.T
        for value in np.unique(column)[:-1]
    )
    root = model.forest.roots[tree_no]
    root_left_mask = (
        inputs[:, model.forest.feature[root]] <= model.forest.threshold[root]
    )
    assert compute_gain(root_left_mask) == pytest.approx(best_gain, rel=1e-9)


def test_load_models_rejects_too_many_models_to_broadcast(spark, served):
    rows = [replace(served[-1], name=str(n)).to_row() for n in range(MAX_MODELS + 1)]
    with pytest.raises(ValueError, match="at most"):
        load_models(create_small_df(spark, SCHEMAS["served_models"], rows))

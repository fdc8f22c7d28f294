"""Batch scoring of DataFrames that contain all feature columns."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
)

from hazeline.columns import FEATURES
from hazeline.functions.aggregates import regression_metrics
from hazeline.ml.models import Regressor


def feature_array() -> Column:
    """Assemble all feature columns into a single array of doubles."""
    return array(*FEATURES).cast("array<double>")


def arrays_to_matrix(
    arrays: pa.Array | pa.ChunkedArray, width: int = len(FEATURES)
) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def apply_to_features(batch_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Return an array column from ``batch_fn``, which maps a feature matrix to a result matrix."""

    @arrow_udf("array<double>")
    def apply_model(features: pa.Array) -> pa.Array:
        results = batch_fn(arrays_to_matrix(features))
        offsets = np.arange(len(results) + 1, dtype=np.int32) * results.shape[1]
        return pa.ListArray.from_arrays(offsets, results.ravel())

    return apply_model(feature_array())


def model_names(models: Sequence[Regressor]) -> Column:
    """Return the names of ``models`` as an array literal."""
    return lit([model.name for model in models]).cast("array<string>")


def score(df: DataFrame, models: Sequence[Regressor]) -> DataFrame:
    """Add ``model_name`` and ``prediction`` in a single pass, one row per input row and model."""

    def predict_all(features: np.ndarray) -> np.ndarray:
        return (
            np.array([model.predict(features) for model in models])
            .reshape(-1, len(features))
            .T
        )

    predictions = map_from_arrays(model_names(models), apply_to_features(predict_all))
    return df.select("*", explode(predictions).alias("model_name", "prediction"))


def compute_error_metrics(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``row_count``, ``rmse``, ``mae`` and ``r2``, grouped by model and any ``keys``."""
    return scored_df.groupBy("model_name", *keys).agg(
        count("*").alias("row_count"),
        *regression_metrics(col("aqi"), col("prediction"))
    )

"""Feature standardisation using the mean and population standard deviation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_pop, when

from hazeline.columns import FEATURES
from hazeline.functions.aggregates import has_multiple_values
from hazeline.operators.reshape import melt


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""


class Moments(NamedTuple):
    """A column's non-null count, mean and population stddev, exact for constant columns."""

    rows: int
    mean: float
    deviation: float


def compute_moments(df: DataFrame, column_names: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of the given columns in a single pass."""
    stats = (
        melt(df, [], column_names)
        .groupBy("column_no")
        .agg(
            count("value"),
            when(has_multiple_values("value"), avg("value")).otherwise(F.min("value")),
            when(has_multiple_values("value"), stddev_pop("value")).otherwise(0.0),
        )
        .collect()
    )
    if not stats:
        raise NoTrainingRowsError("there are no training rows")
    return {
        column_names[column_no]: Moments(*moments)
        for column_no, *moments in sorted(stats)
    }


@dataclass(frozen=True)
class Scaler:
    """A standard scaler: a model's ordered input features, with the mean and scale of each."""

    feature_names: list[str]
    scaler_mean: list[float]
    scaler_scale: list[float]

    @classmethod
    def of(cls, feature_moments: Mapping[str, Moments]) -> Scaler:
        """Build a scaler from moments. A constant feature gets scale 1 and maps to exactly 0."""
        moments = feature_moments.values()
        return cls(
            list(feature_moments),
            [m.mean for m in moments],
            [m.deviation or 1.0 for m in moments],
        )

    def columns(self) -> dict[str, Column]:
        """Return a column expression for each standardised feature, keyed by name."""
        return {
            name: (col(name) - mean) / scale
            for name, mean, scale in zip(
                self.feature_names, self.scaler_mean, self.scaler_scale
            )
        }

    def places(self) -> list[int]:
        """Return the index of each of this scaler's features in ``FEATURES``."""
        return [FEATURES.index(name) for name in self.feature_names]

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Select and standardise this scaler's features from a matrix of all ``FEATURES``."""
        return (features[:, self.places()] - self.scaler_mean) / self.scaler_scale

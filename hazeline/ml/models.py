"""Models serialised as table rows (scaler, linear weights and trees), without pickling."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, when

from hazeline.ml.forest import Forest
from hazeline.ml.scaling import Scaler

# Models are shipped to every executor. These limits, checked on load, cap that at about 1 GB.
MAX_MODELS = 16
MAX_NODES_PER_MODEL = 500_000


class Regressor(Protocol):
    """Interface for models that predict the AQI from a matrix with all ``FEATURES`` as columns."""

    name: str

    def predict(self, features: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class Model:
    """Predicts ``intercept + dot(coefficients, inputs) + tree_weight * sum(leaf values)``.

    ``importances`` is aligned with the feature names and is only set on a newly trained model.
    """

    name: str
    scaler: Scaler
    intercept: float = 0.0
    coefficients: list[float] = field(default_factory=list)
    tree_weight: float = 0.0
    forest: Forest = field(default_factory=Forest)
    is_best: bool = False
    importances: list[float] | None = None

    @property
    def display_name(self) -> str:
        return self.name.replace("_", " ").title()

    @property
    def has_trees(self) -> bool:
        return len(self.forest.roots) > 0

    def predict(self, features: np.ndarray) -> np.ndarray:
        inputs = self.scaler.inputs(features)
        linear_term = (
            inputs @ self.coefficients if self.coefficients else np.zeros(len(features))
        )
        return (
            self.intercept
            + linear_term
            + self.tree_weight * sum(self.forest.outputs(inputs))
        )

    def to_row(self) -> dict[str, Any]:
        """Serialise the model to the table columns that ``load_models`` reads."""
        return {
            "model_name": self.name,
            "is_best": self.is_best,
            **asdict(self.scaler),
            "intercept": self.intercept,
            "coefficients": self.coefficients,
            "tree_weight": self.tree_weight,
            "nodes": self.forest.nodes.to_pylist(),
        }


def load_models(models_df: DataFrame) -> list[Model]:
    """Load the models from ``served_models`` or the registry, sorted by name."""
    bounded_nodes = when(array_size("nodes") <= MAX_NODES_PER_MODEL, col("nodes"))
    arrow_table = (
        models_df.withColumn("nodes", bounded_nodes).limit(MAX_MODELS + 1).toArrow()
    )
    if arrow_table.num_rows > MAX_MODELS or arrow_table["nodes"].null_count:
        raise ValueError(
            f"at most {MAX_MODELS} models of {MAX_NODES_PER_MODEL} nodes are served"
        )
    models = [
        Model(
            name=row["model_name"],
            scaler=Scaler(
                row["feature_names"], row["scaler_mean"], row["scaler_scale"]
            ),
            intercept=row["intercept"],
            coefficients=row["coefficients"],
            tree_weight=row["tree_weight"],
            forest=Forest(pa.Table.from_struct_array(nodes.values)),
            is_best=row["is_best"],
        )
        for row, nodes in zip(
            arrow_table.drop_columns("nodes").to_pylist(), arrow_table["nodes"]
        )
    ]
    return sorted(models, key=lambda model: model.name)

"""Model explainability queries: global feature importance and per-prediction explanations."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from hazeline.ml.models import Model
from hazeline.operators.hourly import EXPLAINED_DAYS
from hazeline.operators.reshape import first_row_per_group
from hazeline.period import Period
from hazeline.plans.runs import JobFailed
from hazeline.plans.training import compute_built_in_importance
from hazeline.queries import inputs
from hazeline.queries.inputs import AS_OF
from hazeline.session import create_small_df, union_all


def feature_importance(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train the three daily models and rank their features by built-in importance."""
    return compute_built_in_importance(inputs.matrix(spark, folder, as_of))

"""One-hot encoding of a string column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, concat, lit, when

from hazeline.operators.ordered import OrderedGroups
from hazeline.storage.scratch import stage

MAX_INLINE_LEVELS = 100


def one_hot_encode(df: DataFrame, column: str) -> DataFrame:
    """One-hot encode ``column`` as ``indicators``, in code-point order, dropping the first level.

    Up to ``MAX_INLINE_LEVELS`` levels are inlined in the plan as literals. With higher cardinality,
    the levels are indexed in Spark and joined back.
    """
    levels_df = df.select(column).dropna().distinct()
    levels = sorted(
        level for (level,) in levels_df.limit(MAX_INLINE_LEVELS + 1).collect()
    )
    if len(levels) <= MAX_INLINE_LEVELS:
        flags = array(*(col(column).eqNullSafe(level) for level in levels[1:]))
        return df.withColumn("indicators", flags.cast("array<int>"))
    single_group_df = stage(levels_df.withColumn("encoded", lit(column)))
    indexed_df = stage(
        OrderedGroups(single_group_df, ["encoded"], [column]).positions()
    )
    indicators = _build_indicator_array(
        col("rows_before").cast("int"), indexed_df.count() - 1
    )
    return df.join(indexed_df, column, "left").select(*df.columns, indicators)


def _build_indicator_array(level_index: Column, width: int) -> Column:
    def zeros(count: Column | int) -> Column:
        return array_repeat(lit(0), count)

    one_hot = concat(zeros(level_index - 1), lit([1]), zeros(width - level_index))
    return when(level_index > 0, one_hot).otherwise(zeros(width)).alias("indicators")

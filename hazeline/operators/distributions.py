"""Distribution and correlation statistics for raw readings or the hourly series."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from hazeline.columns import POLLUTANTS, VALUE_COLUMNS, build_schema_fragment
from hazeline.functions.aggregates import correlation, sample_deviation
from hazeline.functions.aqi import CATEGORIES, MAX_AQI, category_no
from hazeline.functions.values import lookup_by_index
from hazeline.operators.quantiles import (
    QUARTILES,
    compute_column_quantiles,
    compute_station_quantiles,
)
from hazeline.operators.reshape import explode_rows
from hazeline.session import create_small_df

HISTOGRAM_BINS = 30
WHISKER_IQR_MULTIPLIER = 1.5

# Maximum rank error of an approximate quartile, as a fraction of the column's value count.
RANK_ERROR = 0.001


def describe(readings: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per station and value column."""

    def summary_stats(name: str) -> Column:
        return struct(
            count(name).alias("value_count"),
            avg(name).alias("mean_value"),
            sample_deviation(name).alias("std_value"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )

    stats_df = (
        readings.groupBy("station_id")
        .agg(
            posexplode(array(*map(summary_stats, VALUE_COLUMNS))).alias(
                "column_no", "summary"
            )
        )
        .select("station_id", "column_no", "summary.*")
    )
    quartiles_df = compute_station_quantiles(readings, VALUE_COLUMNS, QUARTILES)
    return stats_df.join(quartiles_df, ["station_id", "column_no"], "left").select(
        "station_id",
        lookup_by_index(VALUE_COLUMNS, col("column_no")).alias("column_name"),
        *(
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        ),
    )


def approximate_quartiles(
    readings: DataFrame, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Compute network-wide count, min, max and histogram-estimated quartiles per value column."""
    probabilities = {"min_value": 0.0, **QUARTILES, "max_value": 1.0}
    rows = {name: {"column_name": name, "value_count": 0} for name in VALUE_COLUMNS}
    for name, stats in compute_column_quantiles(
        readings, VALUE_COLUMNS, probabilities, rank_error
    ).items():
        rows[name] |= {"value_count": stats.value_count, **stats.quantiles}
    schema = f"column_name string, value_count bigint, {build_schema_fragment(tuple(probabilities), 'double')}"
    return create_small_df(readings.sparkSession, schema, list(rows.values()))


def missing_counts(readings: DataFrame) -> DataFrame:
    """Count nulls per station and column, omitting columns that have none."""
    checked_columns = ("ts", *VALUE_COLUMNS)
    return (
        readings.groupBy("station_id")
        .agg(
            count("*").alias("record_count"),
            *(count_if(isnull(name)).alias(name) for name in checked_columns),
        )
        .unpivot(
            ["station_id", "record_count"],
            list(checked_columns),
            "column_name",
            "missing_count",
        )
        .filter(col("missing_count") > 0)
        .select("station_id", "column_name", "missing_count", "record_count")
    )


def category_distribution(readings: DataFrame) -> DataFrame:
    """Count each station's readings by health category, including empty categories."""
    category = category_no(col("aqi"))
    in_range_category = when(col("aqi").between(1, MAX_AQI), category)

    def count_by_category(column: str) -> Column:
        counts = [
            count_if(col(column) == number) for number, _ in enumerate(CATEGORIES, 1)
        ]
        return array(*counts).alias(column)

    return (
        readings.select(
            "station_id", category.alias("all"), in_range_category.alias("on_scale")
        )
        .groupBy("station_id")
        .agg(
            count("*").alias("total"),
            count_by_category("all"),
            count_by_category("on_scale"),
        )
        .select("*", posexplode("all").alias("place", "record_count"))
        .select(
            "station_id",
            (col("place") + 1).alias("category_no"),
            lookup_by_index(CATEGORIES, col("place")).alias("category"),
            "record_count",
            (100.0 * col("record_count") / col("total")).alias("percent_of_all"),
            get("on_scale", "place").alias("on_scale_count"),
        )
    )


def aqi_histogram(readings: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width AQI histogram per station; only the last bin includes its upper edge."""
    station_window = Window.partitionBy("station_id")
    value = col("aqi").cast("double")
    low = col("low")
    high = col("high")
    padding = when(low == high, 0.5).otherwise(0.0)

    def bin_edge(bin_no: Column) -> Column:
        return low + bin_no * (high - low) / bins

    bin_counts_df = (
        readings.filter(isnotnull("aqi"))
        .groupBy("station_id", "aqi")
        .count()
        .withColumns(
            {
                "low": F.min(value).over(station_window),
                "high": F.max(value).over(station_window),
            }
        )
        .withColumns({"low": low - padding, "high": high + padding})
        .withColumn(
            "bin", least(floor(bins * (value - low) / (high - low)), lit(bins - 1))
        )
        .groupBy("station_id", "low", "high", "bin")
        .agg(F.sum("count").alias("count"))
    )
    return (
        bin_counts_df.groupBy("station_id", "low", "high")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            "station_id",
            "bin_no",
            bin_edge(col("bin_no")).alias("bin_low"),
            bin_edge(col("bin_no") + 1).alias("bin_high"),
            zeroifnull(col("counts")[col("bin_no")]).alias("record_count"),
        )
    )


def aqi_boxplot(readings: DataFrame) -> DataFrame:
    """Compute each station's AQI quartiles, whiskers and outlier counts."""
    non_null_df = readings.filter(isnotnull("aqi"))
    value = col("aqi").cast("double")
    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q75") - col("q25"))
    too_low = value < col("q25") - fence_offset
    too_high = value > col("q75") + fence_offset

    def count_outliers(is_outlier: Column) -> Column:
        return F.sum(when(is_outlier, col("count")).otherwise(0))

    return (
        non_null_df.groupBy("station_id", "aqi")
        .count()
        .join(compute_station_quantiles(non_null_df, ["aqi"], QUARTILES), "station_id")
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("value_count"),
            *(any_value(name).alias(name) for name in QUARTILES),
            F.min(least(when(~too_low, value), "q25")).alias("low_whisker"),
            F.max(greatest(when(~too_high, value), "q75")).alias("high_whisker"),
            count_outliers(too_low).alias("low_outliers"),
            count_outliers(too_high).alias("high_outliers"),
        )
    )


def pollutant_correlations(readings: DataFrame) -> DataFrame:
    """Rank each station's pollutants by their correlation with its AQI."""
    rank_window = Window.partitionBy("station_id").orderBy(
        F.round("correlation", 6).desc_nulls_last(), "pollutant"
    )
    return (
        readings.groupBy("station_id")
        .agg(*(correlation(name, "aqi").alias(name) for name in POLLUTANTS))
        .select(
            "station_id",
            explode_rows({"pollutant": p, "pairs": col(p)} for p in POLLUTANTS),
        )
        .select("station_id", "pollutant", "pairs.*")
        .withColumn("rank_no", row_number().over(rank_window))
    )


def correlation_matrix(readings: DataFrame) -> DataFrame:
    """Compute network-wide pairwise correlations among the pollutants and the AQI."""
    names = (*POLLUTANTS, "aqi")
    x_names, y_names = zip(*combinations_with_replacement(names, 2))
    pair_no = col("pair_no")
    x_name = lookup_by_index(x_names, pair_no)
    y_name = lookup_by_index(y_names, pair_no)
    x, y = (
        get("values", get(lit([names.index(name) for name in axis_names]), pair_no))
        for axis_names in (x_names, y_names)
    )
    on_diagonal = (x_name == y_name) & isnotnull("pairs.correlation")
    symmetric_pairs = array_distinct(
        array(array(x_name, y_name), array(y_name, x_name))
    )
    # A null placeholder row ensures that every pair has a group. Grouping by pair, rather than
    # computing hundreds of aggregate columns, keeps the loop small enough for the JVM to compile.
    placeholder_df = create_small_df(
        readings.sparkSession, "values array<double>", [{}]
    )
    return (
        readings.select(array(*names).alias("values"))
        .unionByName(placeholder_df)
        .withColumn("pair_no", explode(lit(list(range(len(x_names))))))
        .select(pair_no, x.alias("x"), y.alias("y"))
        .groupBy(pair_no)
        .agg(correlation("x", "y").alias("pairs"))
        .withColumn("names", explode(symmetric_pairs))
        .select(
            get("names", 0).alias("column_a"),
            get("names", 1).alias("column_b"),
            "pairs.pair_count",
            when(on_diagonal, 1.0)
            .otherwise(col("pairs.correlation"))
            .alias("correlation"),
        )
    )

"""The training matrix: calendar, weather and lagged AQI features for each stored hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    format_string,
    greatest,
    isnotnull,
    lag,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from hazeline.columns import (
    AQI_LAGS,
    AQI_ROLLING_MEANS,
    CALENDAR_COLUMNS,
    FEATURES,
    LAGS,
    ROLLING_WINDOWS,
)
from hazeline.functions.times import calendar_fields
from hazeline.functions.values import deterministic_random
from hazeline.operators.hourly import MIN_TRAINING_ROWS
from hazeline.operators.quantiles import compute_column_medians
from hazeline.operators.reshape import explode_rows, fill_nulls
from hazeline.operators.series import station_hour_window
from hazeline.period import Period
from hazeline.session import union_all
from hazeline.storage.scratch import stage

TRAINING_DAYS = 90
ROW_KEY = ("station_id", "ts")

# A feature is selected only if its non-null share of rows exceeds this threshold.
MIN_FEATURE_SHARE = 0.5

# Minimum row count for a train/test split, and the row count below which a warning is reported.
MIN_SPLIT_ROWS, FEW_SAMPLE_ROWS = 2, 20

# The test set targets at least ten rows, with its share of the matrix clamped to these bounds.
MIN_TEST_ROWS = 10
MIN_TEST_SHARE = 0.2
MAX_TEST_SHARE = 0.3


def build_raw_matrix(hourly_df: DataFrame) -> DataFrame:
    """Compute features for each hour with an AQI and enough preceding rows, leaving nulls as is."""
    window = station_hour_window()

    def lag_aqi(offset: int) -> Column:
        return lag("aqi", offset).over(window).cast("double")

    def over_preceding(agg_expr: Column, num_rows: int) -> Column:
        return agg_expr.over(window.rowsBetween(-num_rows, -1))

    derived_columns = {
        **calendar_fields(col("ts")),
        **{name: lag_aqi(offset) for name, offset in zip(AQI_LAGS, LAGS)},
        **{
            name: over_preceding(avg("aqi"), size)
            for name, size in zip(AQI_ROLLING_MEANS, ROLLING_WINDOWS)
        },
        "aqi_rolling_std_24h": over_preceding(stddev_samp("aqi"), 24),
        "aqi_change_1h": lag_aqi(1) - lag_aqi(2),
        "aqi_change_6h": lag_aqi(1) - lag_aqi(7),
        "warmed_up": row_number().over(window) > max(LAGS),
    }
    return (
        hourly_df.withColumns(derived_columns)
        .filter(col("warmed_up") & isnotnull("aqi"))
        .select(*ROW_KEY, "aqi", *FEATURES)
    )


def impute_matrix(raw_matrix: DataFrame) -> DataFrame:
    """Impute each feature's nulls with its exact median across all stations, or 0 if all null."""
    nullable_features = [name for name in FEATURES if name not in CALENDAR_COLUMNS]
    medians = compute_column_medians(raw_matrix, nullable_features)
    return fill_nulls(
        raw_matrix, {name: medians.get(name, 0.0) for name in nullable_features}
    )


def build_training_matrix(hourly_df: DataFrame) -> DataFrame:
    """Build the imputed matrix for an hourly series, backed by a scratch table for reuse."""
    return impute_matrix(stage(build_raw_matrix(hourly_df)))


def feature_validity(raw_matrix: DataFrame) -> DataFrame:
    """Report each feature's completeness and whether it is selected. If none qualifies, all are."""
    row_count = col("row_count")
    present_counts = explode_rows(
        {"feature": name, "present_count": col(name)} for name in FEATURES
    )
    threshold = row_count * MIN_FEATURE_SHARE
    return (
        raw_matrix.agg(
            count("*").alias("row_count"), *(count(f).alias(f) for f in FEATURES)
        )
        .select(
            row_count,
            (greatest(*FEATURES) <= threshold).alias("none_qualifies"),
            present_counts,
        )
        .select(
            *("feature", "row_count", "present_count"),
            try_divide("present_count", row_count).alias("present_share"),
            ((col("present_count") > threshold) | col("none_qualifies")).alias(
                "selected"
            ),
        )
    )


def training_checks(
    hourly_df: DataFrame, stations_df: DataFrame, period: Period
) -> DataFrame:
    """Run the pre-training data checks for ``period`` separately for each station.

    Checks that follow a failed check are null. ``message`` describes the failure or warning.
    """
    running_count = count_if(period.contains()).over(station_hour_window())
    is_sample = period.contains() & (running_count > max(LAGS)) & isnotnull("aqi")
    flagged_df = hourly_df.select("station_id", "ts", is_sample.alias("is_sample"))
    by_station = union_all([flagged_df, stations_df.select("station_id")]).groupBy(
        "station_id"
    )
    total_count, period_count, sample_count = map(
        col, ("total_records", "training_records", "sample_rows")
    )
    has_enough_rows = total_count >= MIN_TRAINING_ROWS
    has_training_data = has_enough_rows & (period_count > 0)
    can_split = sample_count >= MIN_SPLIT_ROWS
    has_few_samples = sample_count < FEW_SAMPLE_ROWS

    def check_status(passed: Column, has_warning: Column = lit(False)) -> Column:
        return when(~passed, "FAILED").when(has_warning, "WARNING").otherwise("SUCCESS")

    return by_station.agg(
        count("ts").alias("total_records"),
        count_if(period.contains()).alias("training_records"),
        count_if("is_sample").alias("sample_rows"),
    ).withColumns(
        {
            "data_check": check_status(has_enough_rows),
            "data_fetch": when(has_enough_rows, check_status(has_training_data)),
            "sample_check": when(
                has_training_data, check_status(can_split, has_few_samples)
            ),
            "success": has_training_data & can_split,
            "message": when(
                ~has_enough_rows, format_string("only %d hours are stored", total_count)
            )
            .when(~has_training_data, "0 hours lie in the training period")
            .when(
                has_few_samples,
                format_string("only %d rows to learn from", sample_count),
            ),
        }
    )


def split_at_random(matrix: DataFrame) -> DataFrame:
    """Add ``side`` ('train' or 'test') by hashing the row key, so the split is reproducible."""
    test_share = min(
        max(MIN_TEST_ROWS / max(matrix.count(), 1), MIN_TEST_SHARE), MAX_TEST_SHARE
    )
    return matrix.withColumn(
        "side", _split_label(deterministic_random("split", *ROW_KEY) >= test_share)
    )


def split_by_time(matrix: DataFrame) -> DataFrame:
    """Add ``side``: 'train' for the earliest 80% of each station's rows and 'test' for the rest."""
    window = station_hour_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_training = 5 * row_number().over(window) <= 4 * count("*").over(unbounded_window)
    return matrix.withColumn("side", _split_label(is_training))


def filter_training_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return split_df.filter(col("side") == "train")


def _split_label(is_training: Column) -> Column:
    return when(is_training, "train").otherwise("test")

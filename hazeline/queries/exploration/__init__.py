"""Exploratory data analysis queries. Only the weekly report deduplicates readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import distributions, trends
from hazeline.plans.exploration import run_exploration
from hazeline.queries import inputs
from hazeline.queries.inputs import AS_OF


def describe_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles per station and value column."""
    return distributions.describe(inputs.readings(spark, folder))


def network_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network-wide count, min, max and approximate quartiles of each value column."""
    return distributions.approximate_quartiles(inputs.readings(spark, folder))


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per station and column, omitting columns with none."""
    return distributions.missing_counts(inputs.readings(spark, folder))


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count each station's readings by health category, with and without out-of-range values."""
    return distributions.category_distribution(inputs.readings(spark, folder))


def aqi_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's AQI histogram with 30 equal-width bins."""
    return distributions.aqi_histogram(inputs.readings(spark, folder))


def aqi_boxplot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's AQI quartiles, whiskers and outlier counts."""
    return distributions.aqi_boxplot(inputs.readings(spark, folder))


def pollutant_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each station's pollutants by their correlation with the AQI."""
    return distributions.pollutant_correlations(inputs.readings(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network-wide correlation matrix of the six pollutants and the AQI."""
    return distributions.correlation_matrix(inputs.readings(spark, folder))


def hazardous_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's first ten hazardous readings and its unhealthy reading counts."""
    return trends.hazardous_periods(inputs.readings(spark, folder))


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return AQI statistics and pollutant means per station and day."""
    return trends.daily_summary(inputs.readings(spark, folder))


def daily_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's worst and best day, and its average daily AQI and variability."""
    return trends.daily_extremes(daily_summary(spark, folder))


def moving_average_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's moving average of daily mean AQI over its last 7 days with readings."""
    return trends.moving_average(daily_summary(spark, folder))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's AQI by hour of day, with a stddev band and the peak and best hour."""
    return trends.hourly_profile(inputs.readings(spark, folder))


def weekday_month_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's AQI by weekday and by month, with the worst and best of each."""
    return trends.weekday_month_profile(inputs.readings(spark, folder))


def half_split_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each station's AQI rose from the older to the newer half of its readings."""
    return trends.half_split_trend(inputs.readings(spark, folder))


def weekly_eda_report(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write all EDA tables for a year of hourly records and return the key findings."""
    warehouse = inputs.scratch_warehouse(spark)
    return run_exploration(warehouse, inputs.hour_source(spark, folder), as_of)

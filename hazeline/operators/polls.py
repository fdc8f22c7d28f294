"""Combine the parsed responses of each poll into a single reading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, struct, when

from hazeline.columns import COORDINATES, POLLUTANTS, VALUE_COLUMNS, WEATHER
from hazeline.functions.values import DEFAULTS, all_not_null, null_column_names
from hazeline.operators.joins import skew_aware_join

_READING_COLUMNS = ("station_id", "ts", *VALUE_COLUMNS)


def with_station_metadata(responses_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Fill missing station names and coordinates from ``stations_df``, and add ``uses_feed``.

    A station whose feed is blank or only a location ("geo:...") has no monitor of its own.
    """
    metadata_columns = ("station_name", *COORDINATES)
    feed = col("station.feed")
    lookup_df = stations_df.select(
        "station_id", struct("feed", *metadata_columns).alias("station")
    )
    return (
        skew_aware_join(responses_df, lookup_df, ["station_id"], "poll_id")
        .withColumns(
            {name: coalesce(name, f"station.{name}") for name in metadata_columns}
        )
        .withColumn(
            "uses_feed", feed.isNotNull() & (feed != "") & ~feed.startswith("geo:")
        )
        .drop("station")
    )


def build_grid_readings(responses_df: DataFrame) -> DataFrame:
    """Build each poll's reading from the grid provider's air and weather responses, if complete."""
    return (
        _aggregate_by_poll(responses_df)
        .filter("has_grid")
        .select("poll_id", *_READING_COLUMNS)
    )


def resolve_polls(responses_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return one row per poll with its reading; ``data_source`` is null if it produced none.

    The station's own monitor takes precedence when it responds, and the grid provider fills its
    missing values. Otherwise only the grid provider is used. ``polled_station_id`` and
    ``started_at`` are populated even for failed polls.
    """
    polls_df = _aggregate_by_poll(
        with_station_metadata(responses_df, stations_df),
        F.min("station_id").alias("polled_station_id"),
        F.min("ts").alias("started_at"),
        *_response_aggregates("kind = 'air'", COORDINATES),
        *_response_aggregates(
            "kind = 'feed' and uses_feed",
            _READING_COLUMNS + COORDINATES,
            prefix="feed_",
        ),
    )
    has_feed = isnotnull("feed_ts")
    has_grid = col("has_grid")
    feed_has_nulls = ~all_not_null([f"feed_{name}" for name in VALUE_COLUMNS])

    def coalesce_sources(name: str) -> Column:
        return coalesce(f"feed_{name}", when(has_grid, col(name))).alias(name)

    def from_primary_source(name: str) -> Column:
        return when(has_feed, col(f"feed_{name}")).when(has_grid, col(name)).alias(name)

    return polls_df.select(
        *("poll_id", "polled_station_id", "started_at"),
        *map(coalesce_sources, _READING_COLUMNS),
        *map(from_primary_source, COORDINATES),
        when(has_feed & has_grid & feed_has_nulls, "feed+grid")
        .when(has_feed, "feed")
        .when(has_grid, "grid")
        .alias("data_source"),
    )


def extract_readings(polls_df: DataFrame) -> DataFrame:
    """Return the readings of resolved polls, including incomplete ones."""
    return polls_df.filter(isnotnull("data_source")).drop(
        "polled_station_id", "started_at"
    )


def accepted_readings(polls_df: DataFrame) -> DataFrame:
    """Return the readings of resolved polls that have all required values."""
    return extract_readings(polls_df).dropna(subset=list(VALUE_COLUMNS))


def compute_poll_statuses(polls_df: DataFrame) -> DataFrame:
    """Report the status of each ingestion step and the missing fields for each resolved poll."""

    def step_status(passed: Column) -> Column:
        return when(passed, "SUCCESS").when(~passed, "FAILED")

    is_fetched = isnotnull("data_source")
    is_complete = when(is_fetched, all_not_null(VALUE_COLUMNS))
    return polls_df.select(
        "poll_id",
        col("polled_station_id").alias("station_id"),
        "started_at",
        step_status(is_fetched).alias("fetch_step"),
        step_status(is_complete).alias("engineering_step"),
        when(is_fetched, null_column_names(VALUE_COLUMNS)).alias("missing_fields"),
        (is_fetched & is_complete).alias("success"),
    )


def _aggregate_by_poll(responses_df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row per poll with the grid provider's reading; ``has_grid`` marks it as complete.

    A single aggregation both combines and deduplicates the responses, starting on the map side.
    """
    weather_columns = {
        name: when(col("has_weather"), col(name)).otherwise(DEFAULTS[name])
        for name in WEATHER
    }
    return (
        responses_df.withColumnRenamed("fetched_at", "ts")
        .groupBy("poll_id")
        .agg(
            *_response_aggregates(
                "kind = 'air'", ("station_id", "ts", "aqi", *POLLUTANTS)
            ),
            *_response_aggregates("kind = 'weather'", WEATHER),
            expr("any(usable and kind = 'weather') as has_weather"),
            *extra_aggregates,
        )
        .withColumns(weather_columns)
        .withColumn("has_grid", all_not_null(VALUE_COLUMNS))
    )


def _response_aggregates(
    condition: str, columns: Sequence[str], prefix: str = ""
) -> list[Column]:
    """Build aggregates that take ``columns`` from the usable response matching ``condition``."""
    return [
        expr(f"max({name}) filter (where usable and {condition}) as {prefix}{name}")
        for name in columns
    ]

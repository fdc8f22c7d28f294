"""Parse and clean hourly poll responses row by row.

Every parser keeps ``poll_id``, ``station_id`` and ``fetched_at`` and flags valid responses in
``usable``. The parsers do not shuffle, so they also work on streams and preserve duplicates.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, isnotnull, lit, rint, size, when

from hazeline.columns import COORDINATES, POLLUTANTS, WEATHER, build_schema_fragment
from hazeline.functions.aqi import MAX_AQI, index_of_pm25, reconciled
from hazeline.functions.payloads import variant_to_double, variant_to_int, parse_payload
from hazeline.functions.values import (
    DEFAULTS,
    plausible_or_default,
    round_to_stored_precision,
)
from hazeline.session import union_all
from hazeline.sources.providers import (
    AIR_KEYS,
    FEED_DEFAULT_AQI,
    FEED_KEYS,
    MICROGRAMS_PER_MILLIGRAM,
    WEATHER_KEYS,
)

_POLL_METADATA_COLUMNS = ("poll_id", "station_id", "fetched_at")
_GRID_PAYLOAD_SCHEMA = "current map<string, variant>"
_FEED_MEASURES_SCHEMA = build_schema_fragment(
    tuple(key for key, _ in FEED_KEYS.values()), "struct<v variant>"
)
_FEED_PAYLOAD_SCHEMA = f"""
    status string,
    data struct<
        aqi variant,
        city struct<name string, geo array<variant>>,
        iaqi struct<{_FEED_MEASURES_SCHEMA}>>"""


def extract_grid_values(
    polls_df: DataFrame,
    payload_keys: Mapping[str, str],
    defaults: Mapping[str, float] | None = None,
) -> DataFrame:
    """Extract the grid provider's raw current values, using ``defaults`` for missing keys."""
    current, defaults = col("current"), defaults or {}
    return parse_payload(polls_df, _GRID_PAYLOAD_SCHEMA).select(
        *_POLL_METADATA_COLUMNS,
        coalesce(size(current) > 0, lit(False)).alias("usable"),
        *(
            variant_to_double(current[key], defaults.get(name)).alias(name)
            for name, key in payload_keys.items()
        ),
    )


def parse_air_responses(polls_df: DataFrame) -> DataFrame:
    """Parse grid pollutants and reconcile the AQI; malformed values other than PM2.5 are null."""
    air_defaults = DEFAULTS | {
        "us_aqi": DEFAULTS["aqi"],
        "co_ug": DEFAULTS["co"] * MICROGRAMS_PER_MILLIGRAM,
    }
    return (
        extract_grid_values(polls_df, AIR_KEYS, air_defaults)
        .fillna({"pm25": DEFAULTS["pm25"]})
        .withColumns(
            {
                "calculated_aqi": index_of_pm25(col("pm25")),
                "co": col("co_ug") / MICROGRAMS_PER_MILLIGRAM,
            }
        )
        .select(
            *_POLL_METADATA_COLUMNS,
            lit("air").alias("kind"),
            "usable",
            reconciled(rint("us_aqi"), col("calculated_aqi")).alias("aqi"),
            *(
                round_to_stored_precision(name, col(name)).alias(name)
                for name in POLLUTANTS
            ),
        )
    )


def parse_weather_responses(polls_df: DataFrame) -> DataFrame:
    """Parse grid weather, defaulting implausible temperatures; other malformed values are null."""
    return (
        extract_grid_values(polls_df, WEATHER_KEYS, DEFAULTS)
        .withColumn(
            "temperature", plausible_or_default("temperature", col("temperature"))
        )
        .select(
            *_POLL_METADATA_COLUMNS,
            lit("weather").alias("kind"),
            "usable",
            *(
                round_to_stored_precision(name, col(name)).alias(name)
                for name in WEATHER
            ),
        )
    )


def parse_feed_responses(polls_df: DataFrame) -> DataFrame:
    """Parse station feed measurements without rounding, deriving an invalid AQI from PM2.5."""
    parsed_df = parse_payload(polls_df, _FEED_PAYLOAD_SCHEMA).select(
        *_POLL_METADATA_COLUMNS,
        lit("feed").alias("kind"),
        (col("status").eqNullSafe("ok") & isnotnull("data")).alias("usable"),
        variant_to_int(col("data.aqi"), FEED_DEFAULT_AQI).alias("aqi"),
        *(
            variant_to_double(col(f"data.iaqi.{key}.v"), default).alias(name)
            for name, (key, default) in FEED_KEYS.items()
        ),
        col("data.city.name").alias("station_name"),
        *(
            variant_to_double(get("data.city.geo", i)).alias(name)
            for i, name in enumerate(COORDINATES)
        ),
    )
    reported_aqi = col("aqi")
    _, default_pm25 = FEED_KEYS["pm25"]
    calculated_aqi = index_of_pm25(coalesce("pm25", lit(default_pm25)))
    return parsed_df.withColumns(
        {
            "aqi": when(reported_aqi.between(1, MAX_AQI), reported_aqi).otherwise(
                calculated_aqi
            ),
            "humidity": plausible_or_default("humidity", col("humidity")),
        }
    )


def poll_answers(
    air_df: DataFrame, weather_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Parse and union the three poll tables; ``kind`` identifies the source of each row."""
    return union_all(
        [
            parse_feed_responses(feed_df),
            parse_air_responses(air_df),
            parse_weather_responses(weather_df),
        ]
    )

"""Parse backfill responses, exploding their parallel arrays into hourly rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    isnotnull,
    least,
    max_by,
    posexplode_outer,
)

from hazeline.columns import WEATHER, build_schema_fragment
from hazeline.functions.payloads import (
    variant_to_json_strings,
    text_number,
    parse_payload,
)
from hazeline.functions.times import provider_time
from hazeline.sources.providers import AIR_KEYS, WEATHER_KEYS

_REQUEST_COLUMNS = ("request_id", "station_id", "request_kind", "fetched_at")


def _places(requests_df: DataFrame, payload_keys: Mapping[str, str]) -> DataFrame:
    """Deduplicate requests and explode each into one row per element of its time array.

    A request with no elements produces one row with a null ``list_index``. ``answered`` is true if
    the response has a time array, and ``in_all_lists`` if the index exists in every value array.
    """
    schema = f"hourly struct<time array<string>, {build_schema_fragment(tuple(payload_keys.values()), 'variant')}>"
    times = col("hourly.time")
    zipped = arrays_zip(
        times.alias("time_text"),
        *(coalesce(name, array()).alias(name) for name in payload_keys),
    )
    return (
        parse_payload(requests_df.dropDuplicates(["request_id"]), schema)
        .withColumns(
            {
                name: variant_to_json_strings(col("hourly")[key])
                for name, key in payload_keys.items()
            }
        )
        .withColumns(
            {
                "answered": times.isNotNull(),
                "shortest": least(*map(array_size, (times, *payload_keys))),
                "places": F.slice(zipped, 1, array_size(times)),
            }
        )
        .select("*", posexplode_outer("places").alias("list_index", "place"))
        .select(
            *_REQUEST_COLUMNS,
            "answered",
            "list_index",
            (col("list_index") < col("shortest")).alias("in_all_lists"),
            "place.time_text",
            provider_time(col("place.time_text")).alias("ts"),
            *(text_number(col("place")[name]).alias(name) for name in payload_keys),
        )
    )


def explode_air_entries(requests_df: DataFrame) -> DataFrame:
    """Return one row per hourly entry or failed request; ``readable`` flags the valid hours."""
    is_readable = col("in_all_lists") & (col("ts") <= col("fetched_at"))
    return _places(requests_df, AIR_KEYS).withColumn("readable", is_readable)


def filter_air_hours(entries_df: DataFrame) -> DataFrame:
    """Filter ``explode_air_entries`` output to valid hours, excluding provider forecasts."""
    return entries_df.filter("readable").select(
        "request_id",
        "list_index",
        "station_id",
        "request_kind",
        "time_text",
        "ts",
        *AIR_KEYS,
    )


def parse_weather_hours(requests_df: DataFrame) -> DataFrame:
    """Return one weather row per request and raw timestamp string, keeping the last duplicate."""
    return (
        _places(requests_df, WEATHER_KEYS)
        .filter(isnotnull("ts"))
        .groupBy("request_id", "time_text", "station_id", "ts")
        .agg(*(max_by(name, "list_index").alias(name) for name in WEATHER))
    )

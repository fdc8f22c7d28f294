"""Convert hourly history into readings and plan backfill requests."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    isnotnull,
    lit,
    to_date,
    when,
    zeroifnull,
)

from hazeline.columns import VALUE_COLUMNS, WEATHER
from hazeline.functions.times import hour_start
from hazeline.operators.hourly import HOUR_KEY
from hazeline.operators.quality import derive_missing_aqi_or_pm25, impute_invalid_values
from hazeline.operators.reshape import explode_rows, first_row_per_group
from hazeline.sources.providers import MICROGRAMS_PER_MILLIGRAM

# The provider's archive lags five days behind, and a request ends at most 30 days after its start.
ARCHIVE_DELAY = timedelta(days=5)
CHUNK_SPAN = timedelta(days=30)
_DAY = timedelta(days=1)


class Chunk(NamedTuple):
    """The inclusive date range of one history request."""

    request_kind: str
    start_date: date
    end_date: date

    @property
    def hours(self) -> int:
        return 24 * (self.end_date - self.start_date + _DAY).days


def build_history_records(air_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Join hourly air and weather data into readings, deriving or imputing missing values."""
    join_keys = ["request_id", "time_text"]
    # Force a sort-merge join: Spark estimates the size from the compressed responses and would
    # otherwise broadcast millions of hourly rows.
    lookup_df = weather_df.select(*join_keys, *WEATHER).hint("merge")
    joined_df = (
        derive_missing_aqi_or_pm25(air_df.withColumnRenamed("us_aqi", "aqi"))
        .withColumn("co", col("co_ug") / MICROGRAMS_PER_MILLIGRAM)
        .join(lookup_df, join_keys, "left")
    )
    return impute_invalid_values(joined_df, check_ranges=False).select(
        "request_id", "list_index", "station_id", "ts", *VALUE_COLUMNS
    )


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Return the latest record per station and hour, breaking ties by the latest request."""
    return first_row_per_group(
        records_df.withColumn("hour_start", hour_start()),
        HOUR_KEY,
        *map(desc, ("ts", "request_id", "list_index")),
    )


def summarize_requests(entries_df: DataFrame) -> DataFrame:
    """Summarize each station's requests, the hours returned and how many of them can be stored."""
    is_valid = col("readable") & (isnotnull("us_aqi") | isnotnull("pm25"))
    is_first_entry = zeroifnull("list_index") == 0
    counts_by_ts_df = entries_df.groupBy(
        "station_id", when(is_valid, col("ts")).alias("ts")
    ).agg(
        count_if(is_first_entry).alias("requests"),
        count_if(~col("answered")).alias("failed_requests"),
        count("list_index").alias("listed_hours"),
        count_if(is_valid).alias("records"),
    )
    count_columns = ("requests", "failed_requests", "listed_hours", "records")
    return counts_by_ts_df.groupBy("station_id").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        (F.sum("listed_hours") - F.sum("records")).alias("skipped_hours"),
        count("ts").alias("unique_records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def compute_daily_averages(air_df: DataFrame, default_pm25: float = 35.0) -> DataFrame:
    """Average AQI and PM2.5 per station and day, using the latest request with AQI for that day."""
    # Decimal sums are order-independent, so a mean on a rounding boundary rounds deterministically.
    avg_aqi, avg_pm25 = (
        avg(col(name).try_cast("decimal(27, 15)")) for name in ("us_aqi", "pm25")
    )
    by_request_df = air_df.groupBy(
        "station_id", to_date("ts").alias("obs_date"), "request_id"
    ).agg(
        count("us_aqi").alias("aqi_hours"),
        bround(avg_aqi).try_cast("int").alias("aqi"),
        coalesce(bround(avg_pm25, 1).cast("double"), lit(default_pm25)).alias("pm25"),
    )
    return first_row_per_group(
        by_request_df.filter(col("aqi_hours") > 0),
        ["station_id", "obs_date"],
        desc("request_id"),
    )


def plan_chunks(today: date, days: int) -> list[Chunk]:
    """Return the request chunks that cover the ``days`` days before ``today``."""
    archive_end = today - ARCHIVE_DELAY
    stride = (CHUNK_SPAN + _DAY).days
    starts = [
        today - timedelta(days=days_ago)
        for days_ago in range(days, ARCHIVE_DELAY.days, -stride)
    ]
    archive_chunks = [
        Chunk("archive", start, min(start + CHUNK_SPAN, archive_end))
        for start in starts
    ]
    return [*archive_chunks, Chunk("recent", archive_end, today - _DAY)]


def compute_chunk_coverage(
    stations_df: DataFrame, readings_df: DataFrame, chunks: list[Chunk]
) -> DataFrame:
    """Count the stored hours per station and chunk, and flag chunks with missing hours."""
    start = min(c.start_date for c in chunks)
    end = max(c.end_date for c in chunks) + _DAY
    start_ts, end_ts = (lit(day).cast("timestamp_ntz") for day in (start, end))
    day = to_date("hour_start")
    hour_counts = [
        count_if(day.between(chunk.start_date, chunk.end_date)) for chunk in chunks
    ]
    stored_hours_df = (
        readings_df.filter((col("ts") >= start_ts) & (col("ts") < end_ts))
        .select("station_id", hour_start().alias("hour_start"))
        .distinct()
        .groupBy("station_id")
        .agg(array(*hour_counts).alias("hours"))
    )
    chunk_rows = explode_rows(
        {
            "chunk_no": index + 1,
            **chunk._asdict(),
            "expected_hours": lit(chunk.hours).cast("long"),
            "stored_hours": zeroifnull(get("hours", index)),
        }
        for index, chunk in enumerate(chunks)
    )
    return (
        stations_df.join(stored_hours_df, "station_id", "left")
        .select("station_id", chunk_rows)
        .withColumn("needs_fetch", col("stored_hours") < col("expected_hours"))
    )

"""Parse alert monitor log files into one row per alert."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    col,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract,
    split,
    translate,
)

from hazeline.functions.times import parse_log_time


def _extract_line_value(prefix_pattern: str) -> Column:
    return btrim(regexp_extract("entry", rf"{prefix_pattern}([^\n]*)", 1), lit(" \t\r"))


def parse_log_entries(logs_df: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Return one row per line starting with 'Alert Level:', with fields from the following lines.

    Missing or malformed fields are null. With ``keep_empty_files``, a file without
    entries produces one row with a null ``entry_no``.
    """
    segments = split("log_text", r"(?:\A|\n)Alert Level:")
    explode_fn = posexplode_outer if keep_empty_files else posexplode
    entries = F.slice("pieces", 2, array_size("pieces"))
    level = translate(lower(_extract_line_value(r"\A")), " ", "_")
    aqi = regexp_extract(_extract_line_value(r"\nAQI:"), r"\A([+-]?\d+)\z", 1)
    return (
        logs_df.select("log_id", "station_id", segments.alias("pieces"))
        .select("log_id", "station_id", explode_fn(entries).alias("place", "entry"))
        .select(
            "log_id",
            (col("place") + 1).alias("entry_no"),
            "station_id",
            level.alias("alert_level"),
            aqi.try_cast("int").alias("aqi"),
            parse_log_time(_extract_line_value(r"\nTimestamp:")).alias("alert_ts"),
        )
    )

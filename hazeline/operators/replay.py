"""Point-in-time views of the hourly series as of each past midnight, without a rebuild per date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    to_date,
)

from hazeline.columns import WEATHER
from hazeline.functions.times import hour_start
from hazeline.operators.hourly import HISTORY_DAYS, HOUR_KEY, deduplicate_readings
from hazeline.session import union_all


def build_hour_versions(readings: DataFrame) -> DataFrame:
    """Build each hour's version history: the readings that were current as of some midnight.

    A version is valid from ``known_on`` until ``replaced_on``. The versions that were never
    replaced form the hourly series of all readings.
    """
    dated_readings = readings.withColumns(
        {"hour_start": hour_start(), "known_on": _ceil_to_date("received_at")}
    )
    version_window = Window.partitionBy(*HOUR_KEY).orderBy("known_on")
    return (
        deduplicate_readings(dated_readings, [*HOUR_KEY, "known_on"])
        .withColumn("leading_id", F.max("reading_id").over(version_window))
        .filter(col("reading_id") == col("leading_id"))
        .select(*HOUR_KEY, "ts", "aqi", *WEATHER, "known_on")
        .withColumn("replaced_on", lead("known_on").over(version_window))
    )


def get_hours_as_of_origins(versions: DataFrame, last_origin: date) -> DataFrame:
    """Return the recent hours known at each ``origin`` up to ``last_origin``.

    Each station's latest hour is included regardless of age. A version that was never replaced is
    emitted only while it is recent or its station's latest, so the output size is
    O(hours + origins) rather than O(hours * origins).
    """
    first_origin = col("first_origin")
    valid_versions = versions.filter(isnotnull("aqi")).withColumn(
        "first_origin", greatest("known_on", _ceil_to_date("ts"))
    )
    lookback_expiry = date_add(to_date("ts"), HISTORY_DAYS)
    recent_versions = valid_versions.withColumn(
        "until", coalesce(date_sub("replaced_on", 1), lookback_expiry)
    )

    origin_window = Window.partitionBy("station_id").orderBy(first_origin, desc("ts"))
    carried_forward = (
        valid_versions.filter(isnull("replaced_on"))
        .withColumn("latest_ts", F.max("ts").over(origin_window))
        .filter(col("ts") == col("latest_ts"))
        .withColumn("until", date_sub(lead(first_origin).over(origin_window), 1))
        .withColumn(
            "first_origin", greatest(first_origin, date_add(lookback_expiry, 1))
        )
    )
    valid_until = least("until", lit(last_origin))
    origin = explode(sequence(first_origin, valid_until)).alias("origin")
    intervals = union_all([recent_versions, carried_forward]).filter(
        first_origin <= valid_until
    )
    return intervals.select("station_id", origin, "ts", "aqi", *WEATHER)


def _ceil_to_date(column: str) -> Column:
    """Return the date of the first midnight at or after the timestamp in ``column``."""
    return date_add(to_date(col(column) - expr("interval 1 microsecond")), 1)

"""Join each poll's air and weather responses, which may arrive separately, late or duplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from hazeline.columns import WEATHER
from hazeline.session import union_all
from hazeline.sources.polls import extract_grid_values
from hazeline.sources.providers import AIR_KEYS, WEATHER_KEYS
from hazeline.storage.scratch import stage
from hazeline.storage.warehouse import Warehouse
from hazeline.streaming.runner import StreamRunner

# Maximum difference between the fetch times of a poll's air and weather responses.
JOIN_TIME_TOLERANCE = timedelta(hours=2)


def pair_air_with_weather(runner: StreamRunner) -> None:
    """Append each poll to ``grid_pairs`` once both its air and weather responses have arrived."""
    warehouse = runner.warehouse

    def process_batch(batch_df: DataFrame) -> None:
        responses_table = warehouse.grid_answers
        incoming_df = stage(batch_df.distinct())
        responses_table.append_new(incoming_df, ["poll_id", "kind"])
        time_bounds = explode(
            array(col("ts") - JOIN_TIME_TOLERANCE, col("ts") + JOIN_TIME_TOLERANCE)
        )
        partition_filter = responses_table.partitions_of(
            incoming_df.select(time_bounds.alias("ts"))
        )
        responses_df = responses_table.read(partition_filter).join(
            incoming_df.select("poll_id").distinct(), "poll_id"
        )
        weather_df = responses_df.filter(col("kind") == "weather").select(
            "poll_id", col("ts").alias("weather_ts"), *WEATHER
        )
        pairs_df = (
            _filter_air_responses(responses_df)
            .join(weather_df, "poll_id")
            .withColumn(
                "has_weather",
                F.abs(col("ts") - col("weather_ts")) <= JOIN_TIME_TOLERANCE,
            )
        )
        warehouse.grid_pairs.append_new(pairs_df.filter("has_weather"), ["poll_id"])

    usable_df = union_all(
        extract_grid_values(runner.source(f"{kind}_polls"), keys).withColumn(
            "kind", lit(kind)
        )
        for kind, keys in (("air", AIR_KEYS), ("weather", WEATHER_KEYS))
    ).filter("usable")
    stream_df = usable_df.withColumnRenamed("fetched_at", "ts").to(
        warehouse.grid_answers.schema
    )
    runner.run("air_weather_pairs", stream_df, process_batch)


def read_air_with_weather(warehouse: Warehouse) -> DataFrame:
    """Return all air responses streamed so far, including those with no weather match yet."""
    pairs_df = warehouse.grid_pairs.read()
    unmatched_df = _filter_air_responses(warehouse.grid_answers.read()).join(
        pairs_df, "poll_id", "left_anti"
    )
    return union_all([pairs_df, unmatched_df.withColumn("has_weather", lit(False))])


def _filter_air_responses(responses_df: DataFrame) -> DataFrame:
    return responses_df.filter(col("kind") == "air").drop("kind", *WEATHER)

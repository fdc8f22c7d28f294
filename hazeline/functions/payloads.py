"""JSON response parsing that distinguishes between missing keys, nulls and strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    nullif,
    regexp_extract,
    split,
    to_json,
    transform,
    try_parse_json,
    when,
)


def parse_payload(responses_df: DataFrame, schema: str) -> DataFrame:
    """Replace ``body`` with the fields of ``schema``, all null for failed or malformed responses.

    Unknown keys are ignored and fields with a mismatched type are null. A ``variant`` field is
    null only if its key is missing. For duplicate keys, the last value is used.
    """
    # Spark exposes this only as a session config, not as a parser option.
    responses_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark stops parsing after the first JSON value, so wrap it in an array to catch trailing text.
    wrapped_body = concat(
        lit("["), when(col("http_status") == 200, col("body")), lit("]")
    )
    parsed = try_parse_json(wrapped_body).try_cast(f"array<struct<{schema}>>")
    # The explode blocks predicate pushdown, which would duplicate the parse in downstream filters.
    return (
        responses_df.select("*", explode(array(parsed)).alias("payloads"))
        .withColumn("payload", when(array_size("payloads") == 1, get("payloads", 0)))
        .select(*(name for name in responses_df.columns if name != "body"), "payload.*")
    )


def variant_to_double(field: Column, default: float | None = None) -> Column:
    """Convert a variant to a double: null if not a JSON number, ``default`` for a missing key."""
    text = to_json(field)
    return text_number(text if default is None else coalesce(text, lit(str(default))))


def text_number(text: Column) -> Column:
    """Parse JSON text as a double. Quoted numbers such as "12" are strings and yield null."""
    # Failed casts throw internally, which is slow, so handle the frequent JSON nulls first.
    return nullif(text, lit("null")).try_cast("double")


def variant_to_json_strings(field: Column) -> Column:
    """Convert a variant array to an array of JSON strings; null if the field is not an array."""
    text = to_json(field)
    serialized_elements = transform(
        field.try_cast("array<variant>"), lambda x: to_json(x)
    )
    # Fast path: without quotes or nesting every comma is a delimiter, and splitting is far cheaper.
    is_simple_array = text.rlike(r'\A\[[^"\[{]+\]\z')
    return when(is_simple_array, split(btrim(text, lit("[]")), ",")).otherwise(
        serialized_elements
    )


def variant_to_int(field: Column, default: int) -> Column:
    """Convert a digits-only variant, quoted or not, to an int; ``default`` for a missing key."""
    digits = regexp_extract(to_json(field), r'\A"?(\d+)"?\z', 1)
    return when(field.isNull(), default).otherwise(digits.try_cast("int"))

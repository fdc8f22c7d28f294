from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, parse_json, transform

from hazeline.functions import aqi, payloads, times, values
from hazeline.operators.quality import impute_invalid_values
from hazeline.session import create_small_df
from tests.building import make_reading, collect_sorted_rows


def apply_column_function(spark, function, sql_type: str, inputs) -> list:
    df = create_small_df(
        spark, f"value {sql_type}", [{"value": value} for value in inputs]
    )
    return [result for (result,) in df.select(function(col("value"))).collect()]


CASES = {
    "index at and between the band edges": (
        aqi.index_of_pm25,
        "double",
        {
            -5: 0,
            0: 0,
            12: 50,
            12.05: 0,
            12.1: 51,
            35.45: 0,
            55.4: 150,
            500.5: 500,
            None: None,
        },
    ),
    "truncating closes the gaps between the bands": (
        lambda pm25: aqi.index_of_pm25(pm25, truncate=True),
        "double",
        {-0.01: 0, 12.05: 50, 12.1: 51, 35.49: 100, 150.5: 201, 1e300: 500, None: None},
    ),
    "concentration of an index": (
        aqi.pm25_of_index,
        "double",
        {0: 0, 50: 12, 51: 12.1, 50.5: 500, 501: 500, -1: 500, None: None},
    ),
    "categories include their upper bound": (
        aqi.category,
        "double",
        {-1: "Good", 50: "Good", 50.1: "Moderate", 300: "Very Unhealthy", None: None},
    ),
    "alert levels include their lower bound": (
        aqi.alert_level,
        "int",
        {99: "good", 100: "moderate", 150: "unhealthy", 300: "hazardous", None: None},
    ),
    "a difference of exactly 80 is believed": (
        lambda reported: aqi.reconciled(reported, lit(50)),
        "int",
        {90: 90, 130: 130, 131: 50, 0: 50, None: 50},
    ),
    "a tenth more is still stable": (
        lambda forecast: aqi.classify_forecast_trend(lit(100), forecast),
        "double",
        {111: "WORSENING", 110: "STABLE", 90: "STABLE", 89: "IMPROVING", None: None},
    ),
    "ties go to the even decimal": (
        lambda value: values.round_half_even(value, 2),
        "double",
        {2.675: 2.68, 0.125: 0.12, -0.135: -0.14, 0.57: 0.57, 1e300: 1e300, None: None},
    ),
    "parts of the day": (
        lambda ts: times.calendar_fields(ts)["time_of_day"],
        "timestamp_ntz",
        {
            datetime(2025, 1, 1, h): part
            for h, part in {5: 4, 6: 1, 12: 2, 21: 3, 22: 4}.items()
        },
    ),
    "an hour that the session's zone skips": (
        times.hour_start,
        "timestamp_ntz",
        {datetime(2025, 3, 9, 2, 30): datetime(2025, 3, 9, 2)},
    ),
    "offsets are dropped, not applied": (
        times.provider_time,
        "string",
        {
            "2025-01-17T05:00": datetime(2025, 1, 17, 5),
            "2025-01-17T05:00:07+05:30": datetime(2025, 1, 17, 5, 0, 7),
            "2025-01-17T24:00": None,
            "2025-01-17T05:00\n": None,
            "2025-01-17": None,
        },
    ),
    "only the numbers of a list are numbers": (
        lambda text: transform(
            payloads.variant_to_json_strings(parse_json(text)), payloads.text_number
        ),
        "string",
        {
            "[1, -2.50, null, 1e2]": [1, -2.5, None, 100],
            '[1, "2", true, "3,4", [5, 6], {"7": 8}, 9]': [
                1,
                None,
                None,
                None,
                None,
                None,
                9,
            ],
            "[[1], false]": [None, None],
            "[]": [],
            '"[1]"': None,
            "1": None,
        },
    ),
    "dates are read strictly": (
        times.iso_date,
        "string",
        {
            "2024-02-29": date(2024, 2, 29),
            "2025-02-29": None,
            "2025-1-2": None,
            "2025": None,
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_known_values(spark, case):
    function, sql_type, expected_by_input = CASES[case]
    assert apply_column_function(spark, function, sql_type, expected_by_input) == list(
        expected_by_input.values()
    )


def test_advisories_are_unique_per_level_and_include_aqi(spark):
    messages = apply_column_function(
        spark,
        lambda level: aqi.format_advisory(level, lit(177)),
        "string",
        aqi.ADVISORY_MESSAGES,
    )
    assert len(set(messages)) == 5
    assert all("177" in message for message in messages)


@pytest.mark.parametrize(
    ("zero_is_missing", "wanted"), [(True, (8, 28, 2)), (False, (0, 28, 1))]
)
def test_zero_wind_speed_is_imputed_only_when_treated_as_missing(
    inbox, zero_is_missing, wanted
):
    inbox.land(readings=[make_reading(1, wind_speed=0.0, temperature=0.0)])
    imputed_df = impute_invalid_values(
        inbox.read("readings"), zero_is_missing=zero_is_missing
    )
    assert collect_sorted_rows(
        imputed_df, "wind_speed", "temperature", "defaults_used"
    ) == [wanted]

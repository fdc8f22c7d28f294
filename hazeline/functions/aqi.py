"""Air quality index (AQI) conversions, health categories, alert levels and advisories."""

from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, lit, rint, when

from hazeline.functions.values import DEFAULTS, lookup_by_index

# US EPA breakpoints: min and max PM2.5 in µg/m³, then min and max AQI.
PM25_BREAKPOINTS = (
    (0.0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300),
    (250.5, 350.4, 301, 400),
    (350.5, 500.4, 401, 500),
)
MAX_AQI = 500

# Maximum allowed difference between the reported AQI and the AQI calculated from PM2.5.
MAX_AQI_DISCREPANCY = 80

# Health categories, their display colors, and the inclusive AQI upper bound of all but the last.
CATEGORIES = (
    "Good",
    "Moderate",
    "Unhealthy for Sensitive Groups",
    "Unhealthy",
    "Very Unhealthy",
    "Hazardous",
)
COLORS = ("#00e400", "#ffff00", "#ff7e00", "#ff0000", "#8f3f97", "#7e0023")
CATEGORY_UPPER_BOUNDS = (50, 100, 150, 200, 300)

# Minimum AQI of each alert level above "good". Unlike categories, levels include their lower bound.
ALERT_LEVEL_THRESHOLDS = {
    "hazardous": 300,
    "very_unhealthy": 200,
    "unhealthy": 150,
    "moderate": 100,
}
ALERT_THRESHOLD = ALERT_LEVEL_THRESHOLDS["unhealthy"]

ADVISORY_MESSAGES = {
    "hazardous": "The air is dangerous for everyone. Stay inside, seal the windows and filter "
    "the air. Get medical help for chest pain or trouble breathing.",
    "very_unhealthy": "Anyone may feel the effects. Put off outdoor plans, keep the windows shut "
    "and wear a well-fitting respirator if you have to go out.",
    "unhealthy": "Keep outdoor exertion short. Children, older people and those with heart or "
    "lung conditions are best off inside.",
    "moderate": "Most people can carry on as usual. Take it easier if you are sensitive to smog.",
    "good": "No precautions are needed.",
}


def _build_case_when(cases: Iterable[tuple[Column, Any]]) -> Column:
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def index_of_pm25(pm25: Column, truncate: bool = False) -> Column:
    """Convert a PM2.5 concentration to AQI; values between two ranges, such as 12.05, map to 0.

    Set ``truncate`` to avoid those gaps by first truncating the concentration to one decimal.
    """
    if truncate:
        pm25 = floor(pm25 * 10) / 10
    interpolated_aqi = _build_case_when(
        (
            pm25.between(pm_lo, pm_hi),
            rint((aqi_hi - aqi_lo) / (pm_hi - pm_lo) * (pm25 - pm_lo) + aqi_lo),
        )
        for pm_lo, pm_hi, aqi_lo, aqi_hi in PM25_BREAKPOINTS
    )
    exceeds_max = pm25 > PM25_BREAKPOINTS[-1][1]
    return (
        interpolated_aqi.when(exceeds_max, MAX_AQI)
        .when(pm25.isNotNull(), 0)
        .cast("int")
    )


def pm25_of_index(aqi: Column) -> Column:
    """Convert an AQI to a PM2.5 concentration; values outside all breakpoint ranges map to 500."""
    return _build_case_when(
        (
            aqi.between(aqi_lo, aqi_hi),
            (pm_hi - pm_lo) / (aqi_hi - aqi_lo) * (aqi - aqi_lo) + pm_lo,
        )
        for pm_lo, pm_hi, aqi_lo, aqi_hi in PM25_BREAKPOINTS
    ).when(aqi.isNotNull(), 500.0)


def verdict(reported: Column, calculated: Column) -> Column:
    """Validate a reported AQI, returning 'kept' if it is valid or the rejection reason if not."""
    return (
        when(reported.isNull(), "missing")
        .when(~reported.between(1, MAX_AQI), "out_of_range")
        .when(F.abs(reported - calculated) > MAX_AQI_DISCREPANCY, "mismatch")
        .otherwise("kept")
    )


def reconciled(reported: Column, calculated: Column) -> Column:
    """Return the reported AQI if valid, else the calculated AQI if nonzero, else the default."""
    return (
        when(verdict(reported, calculated) == "kept", reported)
        .when(calculated != 0, calculated)
        .otherwise(DEFAULTS["aqi"])
        .cast("int")
    )


def category_no(aqi: Column) -> Column:
    """Return the health category number, from 1 (good) to 6 (hazardous)."""
    case_expr = _build_case_when(
        (aqi <= bound, i) for i, bound in enumerate(CATEGORY_UPPER_BOUNDS, 1)
    )
    return case_expr.when(aqi.isNotNull(), len(CATEGORIES))


def category(aqi: Column) -> Column:
    """Return the health category name."""
    return lookup_by_index(CATEGORIES, category_no(aqi) - 1)


def color(aqi: Column) -> Column:
    """Return the display color of the health category."""
    return lookup_by_index(COLORS, category_no(aqi) - 1)


def urgency(aqi: Column) -> Column:
    """Return the advisory urgency, which is 'OK' for all but the three worst categories."""
    return lookup_by_index(
        ("OK", "OK", "OK", "WARNING", "ALERT", "URGENT"), category_no(aqi) - 1
    )


def alert_level(aqi: Column) -> Column:
    """Return the alert level, from 'good' to 'hazardous'."""
    case_expr = _build_case_when(
        (aqi >= threshold, level) for level, threshold in ALERT_LEVEL_THRESHOLDS.items()
    )
    return case_expr.when(aqi.isNotNull(), "good")


def format_advisory(level: Column, aqi: Column) -> Column:
    """Format the advisory message for an alert level and AQI value."""
    message = _build_case_when(
        (level == name, text) for name, text in ADVISORY_MESSAGES.items()
    )
    return concat(lit("AQI "), aqi.cast("string"), lit(": "), message)


def classify_forecast_trend(current: Column, forecast: Column) -> Column:
    """Classify a forecast as worsening, improving or stable (within 10% of the current AQI)."""
    return (
        when(forecast > current * 1.1, "WORSENING")
        .when(forecast < current * 0.9, "IMPROVING")
        .when(forecast.isNotNull() & current.isNotNull(), "STABLE")
    )

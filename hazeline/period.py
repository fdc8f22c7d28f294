"""Time ranges. All datetimes are naive UTC, and the current time is always passed in explicitly."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from hazeline.functions.times import timestamp_literal


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching the tables' timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Period:
    """A time range from ``start`` to ``end``, inclusive."""

    start: datetime
    end: datetime

    @classmethod
    def ending(cls, as_of: datetime, days: int) -> Period:
        """Return the period of ``days`` days ending at ``as_of``."""
        return cls(as_of - timedelta(days=days), as_of)

    def contains(self, column: str = "ts") -> Column:
        """Return a predicate that is true when the timestamp ``column`` is within the period."""
        return col(column).between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )

    def whole_hours(self) -> Period:
        """Return the period expanded to full hour boundaries."""
        return Period(
            self.start.replace(minute=0, second=0, microsecond=0),
            self.end.replace(minute=59, second=59, microsecond=999_999),
        )

    def before(self) -> Period:
        """Return a period covering all time before ``start``."""
        return Period(datetime.min, self.start - timedelta(microseconds=1))

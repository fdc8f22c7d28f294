"""Helpers for building small input tables. All values are synthetic."""

import json
import os
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.columns import MEASURES
from hazeline.sources.tables import SCHEMAS, LandingZone

NOON = datetime(2025, 2, 20, 12)


class FakeLandingZone(LandingZone):
    """A landing zone initialized with empty tables, to which tests can append files."""

    def __init__(self, spark, folder: str):
        super().__init__(spark, folder)
        self.land(**dict.fromkeys(SCHEMAS, ()))

    def land(self, **tables: Sequence[dict]) -> None:
        """Append a Parquet file to each given table. Omitted columns are null."""
        for name, rows in tables.items():
            folder = Path(self.folder, f"{name}.parquet")
            folder.mkdir(parents=True, exist_ok=True)
            file_index = len(list(folder.iterdir()))
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            path = folder / f"part-{file_index:04d}.parquet"
            pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
            # The streaming file source orders files by modification time, so avoid ties.
            os.utime(path, (NOON.timestamp() + file_index,) * 2)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(**offset)


def make_reading(reading_id: int, ts: datetime | None = NOON, **overrides) -> dict:
    defaults = {
        "station_id": 1,
        "aqi": 60,
        **dict.fromkeys(MEASURES, 20.0),
        "received_at": NOON,
    }
    return {**defaults, "reading_id": reading_id, "ts": ts, **overrides}


def make_response(
    poll_id: int, body: object, fetched_at: datetime = NOON, **overrides
) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    row = {
        "poll_id": poll_id,
        "station_id": 1,
        "fetched_at": fetched_at,
        "http_status": 200,
    }
    return {**row, "body": text, **overrides}


def grid(**current) -> dict:
    return {"timezone": "UTC", "current": {"interval": 3600, **current}}


def feed(aqi: object = 80, **values) -> dict:
    return {
        "status": "ok",
        "data": {"aqi": aqi, "iaqi": {k: {"v": v} for k, v in values.items()}},
    }


def make_request(request_id: int, times: Sequence[object], **hourly_values) -> dict:
    return {
        **make_response(
            0, {"hourly": {"time": list(times), **hourly_values}}, at(days=1)
        ),
        "request_id": request_id,
        "request_kind": "archive",
        "start_date": at(days=-30).date(),
        "end_date": NOON.date(),
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]

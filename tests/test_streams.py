"""Test that streams match the batch result regardless of micro-batch boundaries and restarts."""

from collections.abc import Callable
from typing import NamedTuple

import pytest

from hazeline.plans.ingest import POLL_TABLES, ingest_polls, upsert_readings
from hazeline.streaming import polls, readings
from hazeline.streaming.runner import StreamRunner
from tests import awkward
from tests.building import make_response, at, grid, make_reading, collect_sorted_rows
from tests.comparing import assert_same_rows, expected
from tests.stopping import stopped_at


class StreamCase(NamedTuple):
    run: Callable
    sources: tuple[str, ...]
    table: str


STREAM_CASES = {
    "hourly_ingest_stream": StreamCase(ingest_polls, POLL_TABLES, "features"),
    "stream_air_weather_join": StreamCase(
        polls.pair_air_with_weather, POLL_TABLES[:2], "grid_pairs"
    ),
    "stream_hourly_latest": StreamCase(
        readings.keep_hourly_latest, ("readings",), "hourly_arrivals"
    ),
    "stream_dedup_readings": StreamCase(
        readings.pass_distinct_readings, ("readings",), "distinct_readings"
    ),
    "stream_alerts": StreamCase(readings.alert_on_readings, ("readings",), "alerts"),
}


@pytest.mark.parametrize("name", STREAM_CASES)
def test_micro_batching_and_restarts_do_not_change_result(inbox, warehouse, name):
    stream = STREAM_CASES[name]
    tables = awkward.tables()
    runner = StreamRunner(warehouse, inbox)

    def land_slice(start_frac: float, end_frac: float) -> None:
        for source in stream.sources:
            rows = tables[source]
            inbox.land(
                **{
                    source: rows[
                        int(start_frac * len(rows)) : int(end_frac * len(rows))
                    ]
                }
            )

    inbox.land(stations=tables["stations"])
    land_slice(0, 0.02)
    with stopped_at(stream.table, written=False):
        stream.run(runner)
    stream.run(runner)
    land_slice(0.02, 0.5)
    with stopped_at(stream.table, written=True):
        stream.run(runner)
    land_slice(0.5, 0.7)
    land_slice(0.7, 1)
    stream.run(StreamRunner(warehouse, inbox, files_per_batch=1))

    is_air_weather_join = stream.run is polls.pair_air_with_weather
    stored_df = getattr(warehouse, stream.table).read()
    result_df = (
        polls.read_air_with_weather(warehouse) if is_air_weather_join else stored_df
    )
    expected_result = expected(name, inbox.folder)
    assert_same_rows(result_df.select(expected_result.column_names), expected_result)


def test_late_response_invalidating_a_poll_restores_previous_poll(inbox, warehouse):
    runner = StreamRunner(warehouse, inbox)
    inbox.land(
        readings=[make_reading(1, at(hours=3), aqi=70)],
        air_polls=[
            make_response(n, grid(us_aqi=60 + n), at(days=n // 3)) for n in (1, 2, 3)
        ],
    )
    upsert_readings(warehouse, inbox.read("readings"))
    ingest_polls(runner)
    assert collect_sorted_rows(warehouse.features.read(), "aqi") == [
        (62,),
        (63,),
        (70,),
    ]
    inbox.land(
        weather_polls=[
            make_response(n, grid(surface_pressure=None), at(days=40)) for n in (2, 3)
        ]
    )
    ingest_polls(runner)
    assert collect_sorted_rows(warehouse.features.read(), "aqi") == [(61,), (70,)]

"""Test the source parsers against synthetic API responses and logs, including malformed ones."""

import json
from datetime import date, datetime

from hazeline.operators.history import Chunk, plan_chunks
from hazeline.queries import alerts, history, ingest
from hazeline.sources.tables import LandingZone
from tests.building import (
    NOON,
    make_response,
    feed,
    grid,
    make_request,
    collect_sorted_rows,
)


def test_missing_key_uses_default_but_malformed_value_drops_reading(spark, inbox):
    bodies = [
        grid(),
        grid(pm10=7.25),
        grid(pm10=None),
        grid(pm10="7"),
        grid(pm2_5="n/a"),
    ]
    inbox.land(
        air_polls=[make_response(poll_id, body) for poll_id, body in enumerate(bodies)]
    )
    readings_df = ingest.current_air_readings(spark, inbox.folder)
    assert collect_sorted_rows(
        readings_df, "poll_id", "pm10", "pm25", "co", "humidity"
    ) == [
        (0, 25, 12, 0.5, 65),
        (1, 7.2, 12, 0.5, 65),
        (4, 25, 12, 0.5, 65),
    ]


def test_accepts_only_well_formed_json_objects(spark, inbox):
    valid_json = json.dumps(grid(pm10=1))
    bodies = [
        f" {valid_json}\n",
        valid_json[:-1],
        f"{valid_json} x",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    inbox.land(
        air_polls=[make_response(poll_id, body) for poll_id, body in enumerate(bodies)]
    )
    assert collect_sorted_rows(
        ingest.current_air_readings(spark, inbox.folder), "poll_id"
    ) == [(0,)]


def test_prefers_feed_and_falls_back_to_grid(spark, inbox):
    inbox.land(
        stations=[
            {"station_id": 1, "feed": "@roof"},
            {"station_id": 2, "feed": "geo:1;2"},
        ],
        air_polls=[
            make_response(n, grid(us_aqi=55, ozone=9), station_id=n // 5 + 1)
            for n in (1, 2, 4, 5)
        ],
        feed_polls=[
            make_response(1, feed(o3=3)),
            make_response(2, feed("91", o3=None)),
            make_response(3, feed("-", o3=None)),
            make_response(4, {"status": "error", "data": "offline"}),
            make_response(5, feed(o3=3), station_id=2),
        ],
    )
    readings_df = ingest.source_fallback(spark, inbox.folder)
    assert collect_sorted_rows(readings_df, "poll_id", "data_source", "aqi", "o3") == [
        (1, "feed", 80, 3),
        (2, "feed+grid", 91, 9),
        (3, "feed", 99, None),
        (4, "grid", 55, 9),
        (5, "grid", 55, 9),
    ]


def test_history_skips_invalid_timestamps_future_hours_and_out_of_range_indexes(
    spark, inbox
):
    times = [
        "2025-02-01T00:00Z",
        "pending",
        "2025-06-01T00:00",
        *["2025-02-01T03:00"] * 2,
    ]
    history_request = make_request(
        1, times, us_aqi=[10, 11, 12, "x", 14], ozone=[1, 2, 3, 4]
    )
    inbox.land(air_history=[history_request, history_request])
    hourly_df = history.air_history_hours(spark, inbox.folder)
    actual_rows = collect_sorted_rows(hourly_df, "list_index", "us_aqi", "o3", "pm25")
    assert actual_rows == [(0, 10, 1, None), (3, None, 4, None)]


def test_history_daily_average_rounds_half_to_even(spark, inbox):
    times = ["2025-02-01T00:00", "2025-02-01T01:00"]
    inbox.land(air_history=[make_request(1, times, us_aqi=[10, 11], pm2_5=[0.1, 0.2])])
    assert collect_sorted_rows(
        history.history_daily_average(spark, inbox.folder), "aqi", "pm25"
    ) == [(10, 0.2)]


def test_no_chunk_starts_on_archive_end_date():
    recent_chunk = Chunk("recent", date(2025, 2, 24), date(2025, 2, 28))
    assert plan_chunks(date(2025, 3, 1), days=5) == [recent_chunk]
    assert plan_chunks(date(2025, 3, 1), days=36) == [
        Chunk("archive", date(2025, 1, 24), date(2025, 2, 23)),
        recent_chunk,
    ]


def test_log_entry_header_matches_only_at_line_start(spark, inbox):
    lines = [
        *("Alert Level: VERY UNHEALTHY", "AQI: 231", "Timestamp: 2025-01-02T03:04:05"),
        *(
            "Message:",
            " see Alert Level: above",
            "AQI: 999",
            "Alert Level: HAZARDOUS",
            "AQI: 3x",
        ),
    ]
    inbox.land(
        alert_logs=[{"log_id": 1, "station_id": 1, "log_text": "\r\n".join(lines)}]
    )
    entries_df = alerts.alert_log_entries(spark, inbox.folder)
    assert collect_sorted_rows(
        entries_df, "entry_no", "alert_level", "aqi", "alert_ts"
    ) == [
        (1, "very_unhealthy", 231, datetime(2025, 1, 2, 3, 4, 5)),
        (2, "hazardous", None, None),
    ]


def test_landing_zone_reads_json_lines(spark, tmp_path):
    record = make_response(1, grid(pm10=1)) | {"fetched_at": NOON.isoformat()}
    (tmp_path / "air_polls.json").write_text(json.dumps(record))
    polls_df = LandingZone(spark, str(tmp_path), "json").read("air_polls")
    assert collect_sorted_rows(polls_df, "poll_id", "fetched_at", "body") == [
        (1, NOON, record["body"])
    ]

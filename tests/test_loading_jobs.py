"""Test the jobs that populate the feature store, alert log and station model registry."""

import re

import pytest
from pyspark.sql.functions import col

from hazeline.period import Period
from hazeline.plans.alerting import run_alert_monitor
from hazeline.plans.backfill import run_backfill
from hazeline.plans.ingest import (
    POLL_TABLES,
    count_stored_hours,
    upsert_readings,
    run_hourly_ingest,
)
from hazeline.plans.runs import JobFailed
from hazeline.plans.station_models import register_versions
from hazeline.sources.tables import LandingZone
from tests.building import (
    NOON,
    make_response,
    at,
    feed,
    grid,
    make_reading,
    make_request,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows, expected
from tests.stopping import stopped_at


def test_upsert_is_idempotent_and_order_independent(spark, awkward_folder, warehouse):
    readings_df = LandingZone(spark, awkward_folder).read("readings")
    for predicate in ("reading_id >= 3000", "reading_id < 1000", "reading_id < 3000"):
        upsert_readings(warehouse, readings_df.filter(predicate))
    expected_table = expected("hourly_upsert", awkward_folder)
    assert_same_rows(
        warehouse.features.read().select(expected_table.column_names), expected_table
    )


def test_period_read_prunes_date_partitions(inbox, warehouse, capsys):
    inbox.land(readings=[make_reading(n, at(hours=n)) for n in range(72)])
    upsert_readings(warehouse, inbox.read("readings"))
    hourly_df = warehouse.stored_hours(Period(at(hours=14), at(hours=16)))
    assert collect_sorted_rows(hourly_df, "reading_id") == [(14,), (15,), (16,)]
    hourly_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*on_date\S* >= 2025-02-21", capsys.readouterr().out
    )


def test_count_stored_hours_recounts_only_changed_partitions(inbox, warehouse):
    assert count_stored_hours(warehouse) == 0
    inbox.land(readings=[make_reading(n, at(days=n)) for n in range(5)])
    upsert_readings(warehouse, inbox.read("readings"))
    assert count_stored_hours(warehouse) == 5
    inbox.land(
        readings=[make_reading(10, at(days=1)), make_reading(11, at(days=1, hours=1))]
    )
    upsert_readings(warehouse, inbox.read("readings"))
    assert count_stored_hours(warehouse) == count_stored_hours(warehouse) == 6
    assert warehouse.day_counts.written().count() == 5 + 1
    warehouse.features.replace(warehouse.features.read().filter("reading_id >= 10"))
    assert count_stored_hours(warehouse) == 2


@pytest.fixture
def polled(inbox):
    inbox.land(
        stations=[{"station_id": 1, "feed": "@roof"}],
        air_polls=[
            make_response(1, grid(us_aqi=61)),
            make_response(2, None, http_status=None),
        ],
        feed_polls=[make_response(3, feed(o3=None), at(hours=1))],
    )
    return inbox


def test_ingest_reports_every_poll_and_is_idempotent(polled, warehouse):
    run = run_hourly_ingest(warehouse, polled)
    assert collect_sorted_rows(
        warehouse.poll_runs.read(), "poll_id", "fetch_step", "missing_fields"
    ) == [
        (1, "SUCCESS", []),
        (2, "FAILED", None),
        (3, "SUCCESS", ["o3"]),
    ]
    (status,) = warehouse.runs.read().collect()
    assert (status.run_id, status.success, status.error) == (run.run_id, True, None)
    assert status.steps == dict.fromkeys(["fetch", "engineering", "storage"], "SUCCESS")
    assert status.facts["total_records"] == status.facts["rejected_readings"] == "1"
    run_hourly_ingest(warehouse, polled)
    assert collect_sorted_rows(warehouse.features.read(), "poll_id", "aqi") == [(1, 61)]


def test_dry_runs_report_counts_without_writing(polled, warehouse, tmp_path):
    polled.land(
        air_history=[make_request(1, ["2025-02-01T00:00", "never"], us_aqi=[10, 11])]
    )
    assert (
        run_hourly_ingest(warehouse, polled, dry_run=True).facts["accepted_readings"]
        == "1"
    )
    assert run_backfill(warehouse, polled, dry_run=True).facts["skipped_hours"] == "1"
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize(
    ("options", "stored"),
    [
        ({}, [10, 11]),
        ({"keep_existing": True}, [10, 11, 62]),
        ({"period": Period.ending(NOON, days=2)}, [11]),
    ],
)
def test_backfill_overwrites_or_merges(inbox, warehouse, options, stored):
    inbox.land(
        readings=[make_reading(1, aqi=61), make_reading(2, at(hours=1), aqi=62)],
        air_history=[
            make_request(1, ["2025-02-01T00:00", "2025-02-20T12:00"], us_aqi=[10, 11])
        ],
    )
    upsert_readings(warehouse, inbox.read("readings"))
    run = run_backfill(warehouse, inbox, **options)
    assert collect_sorted_rows(warehouse.features.read(), "aqi") == [
        (aqi,) for aqi in stored
    ]
    assert (run.facts["total_records"], run.facts["last_date"]) == (
        str(len(stored)),
        "2025-02-20",
    )


def test_empty_backfill_fails_and_preserves_existing_data(inbox, warehouse):
    inbox.land(
        readings=[make_reading(1)],
        air_history=[make_request(1, ["never"], us_aqi=[10])],
    )
    upsert_readings(warehouse, inbox.read("readings"))
    with pytest.raises(JobFailed):
        run_backfill(warehouse, inbox)
    (status,) = warehouse.runs.read().collect()
    assert (status.success, status.steps) == (False, {"fetch": "FAILED"})
    assert "no record" in status.error
    assert warehouse.features.read().count() == 1


def test_alert_cooldown_persists_across_runs(spark, sample_folder, inbox, warehouse):
    sample_zone = LandingZone(spark, sample_folder)
    tables = {
        name: sample_zone.read(name).toArrow().to_pylist() for name in POLL_TABLES
    }
    tables["air_polls"] += [
        make_response(n, grid(us_aqi=160, pm2_5=70), at(hours=2 * n))
        for n in (0, 1, 3, 4, 8)
    ]
    inbox.land(stations=sample_zone.read("stations").toArrow().to_pylist())
    for poll_ids in (range(2), range(2, 1 << 62), range(0)):
        inbox.land(
            **{
                t: [r for r in rows if r["poll_id"] in poll_ids]
                for t, rows in tables.items()
            }
        )
        run_alert_monitor(warehouse, inbox)
    alerts_df = warehouse.alerts.read().drop("reading_id", "message")
    assert_same_rows(alerts_df, expected("poll_alerts", inbox.folder))
    totals_df = warehouse.alert_totals.read().filter("station_id = 1")
    assert collect_sorted_rows(totals_df, "total_alerts", "last_alert") == [
        (3, at(hours=16))
    ]


def test_registry_is_consistent_after_interrupted_and_repeated_loads(
    spark, awkward_folder, warehouse
):
    versions_df = LandingZone(spark, awkward_folder).read("model_archive")
    is_early_version = col("version_id") < 70
    register_versions(warehouse, versions_df.filter(is_early_version))
    with stopped_at("station_archive", written=True):
        register_versions(warehouse, versions_df.filter(~is_early_version))
    register_versions(warehouse, versions_df.filter(~is_early_version))
    register_versions(warehouse, versions_df.filter(is_early_version))
    registry_df = warehouse.station_registry.read().drop("first_version_id")
    assert_same_rows(registry_df, expected("registry_upsert", awkward_folder))
    assert warehouse.station_archive.read().count() == versions_df.count()

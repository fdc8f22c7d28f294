"""Test that jobs sharing a warehouse are idempotent and preserve each other's output."""

from pyspark.sql.functions import lit, pmod

from hazeline.plans.alerting import run_alert_monitor
from hazeline.plans.backfill import run_backfill
from hazeline.plans.ingest import (
    upsert_readings,
    run_hourly_ingest,
    validate_and_store_readings,
)
from hazeline.plans.runs import tracked_run
from hazeline.plans.station_models import record_runs
from hazeline.session import run_concurrently
from hazeline.sources.tables import LandingZone
from hazeline.streaming.readings import alert_on_readings
from hazeline.streaming.runner import StreamRunner
from tests.building import (
    make_response,
    at,
    grid,
    make_reading,
    make_request,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows, expected


def test_reruns_are_idempotent_and_new_reading_takes_precedence(inbox, warehouse):
    inbox.land(
        readings=[make_reading(n, at(hours=n), aqi=70 + n) for n in range(3)],
        air_polls=[make_response(1, grid(us_aqi=61))],
        air_history=[
            make_request(1, ["2025-02-20T12:00", "2025-02-20T13:00"], us_aqi=[10, 11])
        ],
    )
    jobs = [
        lambda: upsert_readings(warehouse, inbox.read("readings")),
        lambda: run_backfill(warehouse, inbox, keep_existing=True),
        lambda: run_hourly_ingest(warehouse, inbox),
    ]
    for job in (*jobs, *reversed(jobs)):
        job()
    assert collect_sorted_rows(warehouse.features.read(), "hour", "aqi") == [
        (12, 61),
        (13, 11),
        (14, 72),
    ]
    inbox.land(readings=[make_reading(9, aqi=99)])
    jobs[0]()
    assert collect_sorted_rows(warehouse.features.read(), "hour", "aqi")[0] == (12, 99)


def test_ingest_reads_only_new_files_and_accepts_late_responses(inbox, warehouse):
    inbox.land(
        air_polls=[make_response(1, '{"x": 1, "x": 2, "current": {"us_aqi": 61}}')]
    )
    run_hourly_ingest(warehouse, inbox)
    assert run_hourly_ingest(warehouse, inbox).facts["polls"] == "0"
    assert warehouse.poll_runs.written().count() == 1
    inbox.land(weather_polls=[make_response(1, grid(temperature_2m=17), at(days=200))])
    run_hourly_ingest(warehouse, inbox)
    assert collect_sorted_rows(warehouse.features.read(), "aqi", "temperature") == [
        (61, 17)
    ]


def test_validation_rerun_does_not_duplicate_readings(inbox, warehouse):
    for first_id in (1, 3):
        inbox.land(
            readings=[make_reading(first_id), make_reading(first_id + 1, o3=None)]
        )
        validate_and_store_readings(warehouse, inbox.read("readings"))
    assert collect_sorted_rows(warehouse.valid_readings.read(), "reading_id") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(warehouse.rejected_readings.read(), "reading_id") == [
        (2,),
        (4,),
    ]


def test_training_run_split_across_two_loads_matches_single_load(
    spark, awkward_folder, warehouse
):
    versions_df = LandingZone(spark, awkward_folder).read("model_archive")
    for remainder in (0, 1):
        record_runs(
            warehouse, versions_df.filter(pmod("version_id", lit(2)) == remainder)
        )
    expected_result = expected("training_run_history", awkward_folder)
    assert_same_rows(warehouse.station_runs.read(), expected_result)


def test_poll_alert_does_not_suppress_reading_alerts(inbox, warehouse):
    inbox.land(
        air_polls=[make_response(1, grid(us_aqi=160, pm2_5=70))],
        readings=[make_reading(n, at(days=n - 2), aqi=160) for n in (1, 2)],
    )
    run_alert_monitor(warehouse, inbox)
    alert_on_readings(StreamRunner(warehouse, inbox))
    alert_rows = collect_sorted_rows(warehouse.alerts.read(), "reading_id", "poll_id")
    assert alert_rows == [(None, 1), (1, None), (2, None)]


def test_concurrent_jobs_all_record_status_as_plain_parquet(spark, warehouse):
    def run_job(name: str) -> None:
        with tracked_run(warehouse, name):
            pass

    run_concurrently(spark, run_job, "abcdef")
    assert collect_sorted_rows(spark.read.parquet(warehouse.runs.path), "job") == [
        *zip("abcdef")
    ]

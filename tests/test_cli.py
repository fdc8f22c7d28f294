import json
from datetime import datetime
from pathlib import Path

import pytest

from hazeline.cli import main, utc_time
from tests.building import make_response, grid, collect_sorted_rows


@pytest.fixture
def run(spark, sample_folder, warehouse):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    path_args = ["--landing", sample_folder, "--warehouse", warehouse.root]
    yield lambda command: main([*command.split(), *path_args])
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


def test_jobs_consume_upstream_job_output(run, warehouse):
    as_of_arg = "--as-of 2025-03-01"
    assert run(f"forecast --served {as_of_arg}") == 1
    assert run("backfill --days 10 --as-of 2020-01-01") == 1
    for command in (
        f"backfill --days 130 {as_of_arg}",
        "ingest",
        "stream alerts",
        f"forecast --served --horizon 2 {as_of_arg}",
        f"dashboard --model ridge {as_of_arg}",
    ):
        assert run(command) == 0
    assert run(f"forecast --served --model unknown {as_of_arg}") == 1
    rows = warehouse.dashboard.read().collect()
    assert rows and all(row.forecast_2 >= 20 and row.forecast_3 is None for row in rows)


def test_reporting_jobs_succeed_on_loaded_store(run, warehouse):
    period_args = "--as-of 2025-03-01 --days 20"
    for command in ("load", "screen", "register", "alerts"):
        assert run(command) == 0
    for job in (
        "explore",
        "backtest",
        "explain --served",
        "review --served --model best",
    ):
        assert run(f"{job} {period_args}") == 0
    folders = [row.facts.get("folder") for row in warehouse.runs.read().collect()]
    assert sum(Path(folder).is_dir() for folder in folders if folder) == 3
    for table in (
        warehouse.rejected_readings,
        warehouse.station_runs,
        warehouse.station_models,
    ):
        assert not table.read().isEmpty()


def test_ingests_json_lines_with_conf_overrides(spark, run, warehouse, tmp_path):
    response = make_response(1, grid(us_aqi=61))
    (tmp_path / "air_polls.json").write_text(
        json.dumps(response, default=datetime.isoformat)
    )
    for table in ("weather_polls", "feed_polls", "stations"):
        (tmp_path / f"{table}.json").touch()
    io_args = f"--landing {tmp_path} --format json --warehouse {warehouse.root}"
    assert main(f"ingest {io_args} --conf spark.hazeline.note=a=b".split()) == 0
    assert collect_sorted_rows(warehouse.features.read(), "ts", "aqi") == [
        (response["fetched_at"], 61)
    ]
    assert spark.conf.get("spark.hazeline.note") == "a=b"


def test_exports_query_results_and_model_list(spark, run, warehouse):
    assert run("query aqi_history --as-of 2025-01-10") == run("query best_model") == 0
    folder = warehouse.runs.read().filter("job = 'aqi_history'").first().facts["folder"]
    (latest_ts,) = spark.read.parquet(f"{folder}/result").selectExpr("max(ts)").first()
    assert datetime(2025, 1, 9) < latest_ts <= datetime(2025, 1, 10)
    assert run("models") == 0
    assert collect_sorted_rows(warehouse.runs.read(), "job") == [
        ("aqi_history",),
        ("best_model",),
        ("models",),
    ]


@pytest.mark.parametrize(
    "line",
    ["forecast --horizon 0", "train --as-of soon", "stream nothing", "load --conf key"],
)
def test_rejects_invalid_options(run, line):
    with pytest.raises(SystemExit):
        run(line)


def test_timezone_aware_timestamp_is_converted_to_utc():
    assert utc_time("2025-03-01T05:00+05:00") == datetime(2025, 3, 1)

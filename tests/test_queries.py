"""Test every query against its reference SQL statement and on empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from hazeline.operators.ordered import BLOCK_ROWS_SETTING
from hazeline.queries.catalogue import QUERIES
from hazeline.queries.statements import list_statement_names
from tests.building import FakeLandingZone
from tests.comparing import assert_same_rows, expected

# Message wording is unspecified, so these SQL statements return every column except `message`.
SQL_WITHOUT_MESSAGE_BY_QUERY = {
    "alert_levels": "reading_levels",
    "alert_monitor": "poll_alerts",
    "training_check_status": "training_check_status_counts",
}
SQL_NAME_BY_QUERY = {
    name: name for name in list_statement_names() if name in QUERIES
} | SQL_WITHOUT_MESSAGE_BY_QUERY

# These queries return column-level statistics, so they produce rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "feature_validity": 22,
    "network_quantiles_approx": 11,
    "correlation_matrix": 49,
}


@pytest.fixture(scope="module")
def folders(spark, sample_folder, awkward_folder, tmp_path_factory) -> dict[str, str]:
    empty_zone = FakeLandingZone(spark, str(tmp_path_factory.mktemp("empty")))
    return {
        "sample": sample_folder,
        "awkward": awkward_folder,
        "empty": empty_zone.folder,
    }


@pytest.fixture(scope="module")
def started(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run all selected cases concurrently, since a single small query leaves most cores idle.

    On the "awkward" edge-case dataset, groups of a few hundred rows are split into blocks.
    """
    small_block_session = spark.newSession()
    small_block_session.conf.set(BLOCK_ROWS_SETTING, "100")

    def run_query(dataset: str, name: str) -> pa.Table:
        session = small_block_session if dataset == "awkward" else spark
        return QUERIES[name](session, folders[dataset]).toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected_items
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_NAME_BY_QUERY)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(started, folders, tables, name):
    result = started[tables, name].result()
    if name in SQL_WITHOUT_MESSAGE_BY_QUERY:
        result = result.drop_columns("message")
    assert_same_rows(result, expected(SQL_NAME_BY_QUERY[name], folders[tables]))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_input(started, tables, name):
    assert started[tables, name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )

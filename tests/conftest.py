import os
from collections.abc import Iterator

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from hazeline.ml.models import Model
from hazeline.operators.ordered import BLOCK_ROWS_SETTING
from hazeline.queries import inputs
from hazeline.session import session_builder
from hazeline.storage.warehouse import Warehouse
from tests import awkward
from tests.building import FakeLandingZone

# Tests run many code paths on little data, so the JVM's C1 JIT compiler performs best.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving time, which must not affect results."""
    session = (
        session_builder("hazeline-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    landing_zone = FakeLandingZone(spark, str(tmp_path_factory.mktemp("awkward")))
    landing_zone.land(**awkward.tables())
    return landing_zone.folder


@pytest.fixture(scope="session")
def matrix(spark, sample_folder) -> DataFrame:
    return inputs.matrix(spark, sample_folder)


@pytest.fixture(scope="session")
def matrix_rows(matrix) -> pd.DataFrame:
    return matrix.orderBy("station_id", "ts").toArrow().to_pandas()


@pytest.fixture(scope="session")
def served(spark, sample_folder) -> list[Model]:
    return inputs.served_models(spark, sample_folder)


@pytest.fixture
def inbox(spark, tmp_path) -> FakeLandingZone:
    return FakeLandingZone(spark, str(tmp_path / "landing"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def small_blocks(spark) -> Iterator[None]:
    """Lower the block size so small groups are split like million-row groups on a cluster."""
    spark.conf.set(BLOCK_ROWS_SETTING, "100")
    yield
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture
def large_tables(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

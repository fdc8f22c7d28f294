import os
from collections.abc import Iterator

import pytest
from tokenizers import Tokenizer

from hazeline.llm import queries
from hazeline.llm.skew import BROADCAST_ROWS_SETTING
from hazeline.llm.vocabulary import Vocabulary, read_tokenizer_file

LARGE_SCALE_CONF = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}


@pytest.fixture(scope="session")
def corpus_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return queries.tokenizer_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="session")
def vocabulary(tokenizer_file) -> Vocabulary:
    return read_tokenizer_file(tokenizer_file)


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    """Simulate a large corpus: no broadcasts, many partitions and groups spanning Arrow batches."""
    for name, value in LARGE_SCALE_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_SCALE_CONF:
        spark.conf.unset(name)

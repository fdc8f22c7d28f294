"""Fault injection for failing a job just before or after a table write."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from hazeline.storage.table import Table


@contextmanager
def stopped_at(table_name: str, written: bool) -> Iterator[None]:
    """Inject a failure at the first append to ``table_name`` and assert that the block raises it.

    The failure occurs after the write if ``written`` is true, and before it otherwise.
    """
    original_append = Table.append

    def append_with_failure(table: Table, *args, **kwargs) -> None:
        is_target = table.path.endswith(f"/{table_name}")
        if written or not is_target:
            original_append(table, *args, **kwargs)
        if is_target:
            raise ConnectionError("stopped for the test")

    with patch.object(Table, "append", append_with_failure):
        with pytest.raises(Exception, match="stopped for the test"):
            yield

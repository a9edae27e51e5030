"""Fault injection for interrupting a job at a chosen point."""

from contextlib import contextmanager
from unittest import mock

import pytest

from reachline.sources.store import Table


@contextmanager
def stopping_before(table_name: str):
    """Inject and expect a failure after writing the named table's files, but before publishing."""
    original_publish = Table._publish

    def publish_or_raise(table, *args):
        if table.name == table_name:
            raise InterruptedError("stopped by the test")
        return original_publish(table, *args)

    with mock.patch.object(Table, "_publish", publish_or_raise):
        with pytest.raises(Exception, match="stopped by the test"):
            yield

"""Force the tests in this directory to use the bulk load code paths. All data is synthetic."""

import pytest

from reachline.session import BULK_ROWS


@pytest.fixture(autouse=True)
def every_load_is_large(configure):
    configure(BULK_ROWS, 1)

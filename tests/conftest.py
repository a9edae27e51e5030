import os

import pytest

from reachline.session import create_local_session
from tests.tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = create_local_session(
        settings={
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.log.level": "ERROR",
            # This time zone has a DST gap on 2024-03-31, which must not affect any result.
            "spark.sql.session.timeZone": "Europe/Helsinki",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(setting, value):
        key = getattr(setting, "key", setting)
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )

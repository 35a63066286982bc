"""Shared fixtures. The session time zone is far from UTC to expose any time zone dependence."""

import os

import pytest

from gaugewatch.runtime import session_builder
from gaugewatch.series.blocks import LONG_SERIES_SETTING
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("gaugewatch-tests")
        .master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def data_dir(sample_tables):
    return f"{sample_tables}/sf0.01"


@pytest.fixture(scope="session")
def small_dir(sample_tables):
    return f"{sample_tables}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def split_above(spark):
    """Yield a per-test setter for the row count above which a series is split into blocks."""
    yield lambda max_rows: spark.conf.set(LONG_SERIES_SETTING, max_rows)
    spark.conf.unset(LONG_SERIES_SETTING)


@pytest.fixture
def folder(tmp_path):
    return tmp_path.as_uri()

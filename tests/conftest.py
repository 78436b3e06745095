"""Shared fixtures for Spark sessions and test data directories."""

import pytest

from tests.awkward_tables import write_dirty_tables, write_empty_tables
from tests.support import get_data_dir, create_local_session, create_stress_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def strained(spark):
    return create_stress_session(spark)


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    smallest_data_dir = get_data_dir("sf0.001")
    return {
        "supplied": get_data_dir("sf0.01"),
        "awkward": write_dirty_tables(
            smallest_data_dir, tmp_path_factory.mktemp("awkward")
        ),
        "empty": write_empty_tables(
            smallest_data_dir, tmp_path_factory.mktemp("empty")
        ),
    }

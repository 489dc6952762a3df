"""Shared Spark session and dataset fixtures."""

import os

import pytest

from tests import messy
from tests.support import LARGE_SCALE_CONF, configured, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def small_city() -> str:
    """Path to a dataset of about 100 restaurants."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def city() -> str:
    """Path to a dataset of about 1,000 restaurants, enough to evaluate models and estimates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_city(tmp_path_factory) -> str:
    """Path to a small dataset with ties, nulls, invalid values and a hot key (a third of rows)."""
    return messy.write_city_dataset(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def as_if_huge(spark):
    """Lower all size thresholds so that small datasets exercise the large-scale code paths."""
    with configured(spark, LARGE_SCALE_CONF):
        yield

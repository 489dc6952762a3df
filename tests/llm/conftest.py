import random

import pytest

from tests.support import configured


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.fixture(autouse=True, scope="package")
def few_tasks(spark):
    """Use just enough partitions to exercise cross-partition behavior."""
    parallelism_conf = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.leafNodeDefaultParallelism": 3,
    }
    with configured(spark, parallelism_conf):
        yield

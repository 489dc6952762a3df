"""Check that every job with a reference SQL statement returns exactly the same result.

Each job runs twice: on the sample tables with default settings, and on the messy tables with
the large-scale execution strategies enabled.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from platewatch.plans import sql
from platewatch.plans.catalog import jobs
from tests.support import LARGE_SCALE_CONF, assert_matches_sql, configured

JOBS = jobs()
SETTINGS = {"small_city": {}, "messy_city": LARGE_SCALE_CONF}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since small jobs spend most of their time waiting."""
    folder = request.getfixturevalue(request.param)
    selected_jobs = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    )

    def compare(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, folder), folder, name)

    with configured(spark, SETTINGS[request.param]), ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(compare, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if sql.has_statement(name)])
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()

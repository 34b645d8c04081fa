"""Every job with a SQL spec matches it on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from songmart.registry import JOBS
from songmart.sql_specs import has_sql_spec, load_sql_spec
from tests.support.sql import assert_matches_sql

SHOP_FIXTURES = ("sample_dir", "odd_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently up front, since each is too small to use all cores."""
    data_dirs = {shop: request.getfixturevalue(shop) for shop in SHOP_FIXTURES}
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = [test.callspec.params for test in selected_tests]

    def run_job(job: str, shop: str):
        return JOBS[job](spark.newSession(), data_dirs[shop]).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {(case["job"], case["shop"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", SHOP_FIXTURES)
@pytest.mark.parametrize("job", [name for name in JOBS if has_sql_spec(name)])
def test_job_matches_sql_spec(request, results, job, shop):
    assert_matches_sql(
        results[job, shop].result(), load_sql_spec(job), request.getfixturevalue(shop)
    )

"""Check job results on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from highseason.catalog import JOBS
from highseason.definitions import has_sql_definition
from tests.support import collect_rows

JOBS_WITH_DEFINITIONS = [name for name in JOBS if has_sql_definition(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit all selected test cases to a thread pool, since a single small job leaves most cores idle."""

    def run_job(job, folder):
        return collect_rows(JOBS[job](spark.newSession(), folder))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(
                run_job, case["job"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty_data"])
@pytest.mark.parametrize(
    "job", [name for name in JOBS if name not in JOBS_WITH_DEFINITIONS]
)
def test_jobs_without_sql_definition_return_no_rows_for_empty_tables(
    results, job, data
):
    assert results[job, data].result() == []

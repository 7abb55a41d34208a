"""Every job with a SQL definition returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coursepulse.catalog import get_batch_jobs
from coursepulse.sql_definitions import sql_definition
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

JOBS = get_batch_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_definition(job)]


@pytest.fixture(scope="module")
def results(spark, request):
    """Futures for all selected cases, run concurrently because small jobs leave most cores idle."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected
    ]
    thread_pool = ThreadPoolExecutor(4)
    yield {
        (name, folder): thread_pool.submit(
            run_job, name, request.getfixturevalue(folder)
        )
        for name, folder in cases
    }
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(request, results, name, folder):
    expected = run_sql(request.getfixturevalue(folder), sql_definition(JOBS[name]))
    assert expected.num_rows
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(results, name, folder):
    result = results[name, folder].result()
    if name == "stream_all_jobs":
        assert (
            collect_sorted_rows(result.drop_columns("job_name"))
            == [(0, 0, 0)] * 5 + [(0, None, 0)] * 2
        )
    else:
        assert result.num_rows == 0

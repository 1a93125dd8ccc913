"""Test each job against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratetide.crosscheck import has_sql, load_job_sql
from ratetide.jobs import all_jobs
from tests.support import assert_rows_equal, collect_rows, run_sql, write_tables

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_sql(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def data_dirs(sample_dir, awkward_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected jobs concurrently, since scheduling overhead dominates small jobs."""

    def run_job(name, tables):
        result_df = JOBS[name](spark, data_dirs[tables])
        return result_df.columns, collect_rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, data_dirs, name, tables):
    expected = run_sql(load_job_sql(JOBS[name]), data_dirs[tables])
    columns, rows = results[name, tables].result()
    assert columns == expected.columns
    assert_rows_equal(rows, expected.fetchall())
    assert rows or tables == "empty"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, tables
):
    _, rows = results[name, tables].result()
    assert rows == []

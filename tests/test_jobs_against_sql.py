"""Check that every job with an exact result matches its reference SQL in rows, columns and types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.plans.catalog import discover_jobs
from playmart.plans.sql import expected_sql, list_sql_jobs
from tests.comparison import assert_same_table, query


@pytest.fixture(scope="module")
def comparisons(request, spark, source_dirs):
    """Run the selected cases concurrently, since a single job leaves most cores idle on data this small."""

    def assert_job_matches_sql(data_set: str, job: str) -> None:
        source_dir = source_dirs[data_set]
        assert_same_table(
            discover_jobs()[job](spark, source_dir),
            query(source_dir, expected_sql(job)),
        )

    selected_params = (
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    )
    cases = [(params["data_set"], params["job"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(assert_job_matches_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", list_sql_jobs())
@pytest.mark.parametrize("data_set", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, data_set, job):
    comparisons[data_set, job].result()

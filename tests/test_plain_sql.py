"""Check every job with an exact result against its reference SQL on typical, messy and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tallyward import catalog
from tests.support import assert_matches_sql

JOBS = catalog.get_all_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark, spark_as_if_large, clinic, messy_clinic, empty_clinic):
    """Yield a future per selected comparison, run concurrently as each leaves most cores idle."""
    inputs = {
        "usual": (spark, clinic),
        "awkward": (spark, messy_clinic),
        "salted": (spark_as_if_large, messy_clinic),
        "empty": (spark, empty_clinic),
    }

    def compare(name: str, tables: str) -> None:
        session, source = inputs[tables]
        assert_matches_sql(JOBS[name](session, source), source, name)

    selected = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        case: pool.submit(inheritable_thread_target(spark)(compare), *case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["usual", "awkward", "salted", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if catalog.has_reference_sql(name)]
)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", [name for name in JOBS if not catalog.has_reference_sql(name)]
)
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, name, empty_clinic
):
    assert JOBS[name](spark, empty_clinic).collect() == []

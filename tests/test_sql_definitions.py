"""Tests that each job with a SQL definition matches the result of running that SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse.definitions import load_sql_definition
from tallyhouse.plans.ordered import HOT_KEY_ROWS_SETTING
from tallyhouse.registry import discover_jobs
from tests.comparison import assert_tables_equal, run_sql

JOBS = {name: job for name, job in discover_jobs().items() if load_sql_definition(job)}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, small, hostile
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, because a single small job leaves most cores idle."""
    hot_key_session = spark.newSession()
    hot_key_session.conf.set(HOT_KEY_ROWS_SETTING, "3")
    inputs = {"sample": (spark, small), "hostile": (hot_key_session, hostile)}

    def compare(name: str, tables: str) -> None:
        session, data_dir = inputs[tables]
        expected = run_sql(load_sql_definition(JOBS[name]), data_dir)
        assert len(expected) or tables == "hostile", "Two empty results prove nothing."
        assert_tables_equal(JOBS[name](session, data_dir), expected)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "hostile"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(comparisons, name, tables):
    comparisons[name, tables].result()

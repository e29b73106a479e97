"""Tests that every job with an exact result matches its DuckDB reference query."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests import odd_tables
from tests.comparison import assert_matches_sql, connect
from tillstar.cli import discover_jobs


def _get_reference_sql(job) -> str | None:
    module_name = job.__module__.removesuffix("jobs") + "sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS = discover_jobs()
REFERENCE_QUERIES = {
    name: sql for name, job in JOBS.items() if (sql := _get_reference_sql(job))
}
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since query planning dominates runtime on small inputs."""

    def check_job(name: str) -> None:
        result_df = JOBS[name](spark, odd_dir)
        assert_matches_sql(result_df, REFERENCE_QUERIES[name], odd_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_on_odd_rows"
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check_job, name) for name in job_names}


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_on_odd_rows(comparisons, name):
    comparisons[name].result()


def test_all_reference_queries_return_rows_on_edge_case_data(odd_dir):
    with connect(odd_dir) as connection:
        assert [
            name
            for name, sql in REFERENCE_QUERIES.items()
            if not connection.sql(sql).to_arrow_table().num_rows
        ] == []


@pytest.mark.parametrize(
    "name",
    [name for name in REFERENCE_QUERIES if ".reporting." in JOBS[name].__module__],
)
def test_reports_match_sql_on_sample_data(spark, samples, name):
    assert_matches_sql(
        JOBS[name](spark, str(samples / "sf0.001")),
        REFERENCE_QUERIES[name],
        samples / "sf0.001",
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_sales",
        "rejected_sales",
        "average_basket",
        "customer_rfm_scores",
        "product_families",
    ],
)
def test_jobs_match_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = odd_tables.write(tmp_path, {})
    assert_matches_sql(JOBS[name](spark, data_dir), REFERENCE_QUERIES[name], data_dir)

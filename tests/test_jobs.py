"""Compare every job with the row-by-row reference implementation on edge-case, sample and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests import quality
from tests.builders import write_tables
from tests.by_hand import ReferenceJobs
from tests.compare import assert_same_rows, run_duckdb_query, table_rows
from tillworks.definitions import SQL_FILES, load_sql
from tillworks.jobs import discover_jobs

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def settings(spark, sliced_spark, awkward_dir, data_root, tmp_path_factory):
    """Map each dataset to its Spark session and input directory."""
    return {
        "awkward": (sliced_spark, awkward_dir),
        "sample": (spark, f"{data_root}/sf0.001"),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def result_of(request, settings):
    """Yield a lookup for a job's rows and physical plan. Selected jobs run concurrently, once per dataset."""

    def run_job(name, dataset):
        result_df = JOBS[name](*settings[dataset])
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    pool = ThreadPoolExecutor(6)
    submit_job = cache(lambda name, dataset: pool.submit(run_job, name, dataset))
    for item in request.session.items:
        if item.module is request.module:
            submit_job(item.callspec.params["name"], item.callspec.params["data"])
    yield lambda name, dataset: submit_job(name, dataset).result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def shops(settings):
    return {
        dataset: ReferenceJobs(data_dir) for dataset, (_, data_dir) in settings.items()
    }


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["awkward", "sample", "empty"])
def test_job_matches_reference(result_of, shops, name, data):
    table, _ = result_of(name, data)
    if hasattr(quality, name):
        getattr(quality, name)(shops[data], table_rows(table))
    else:
        assert (
            len(table) or data == "empty"
        ), "the tables should give the job something to return"
        assert_same_rows(table_rows(table), getattr(shops[data], name)())


@pytest.mark.parametrize("name", [name for name in JOBS if name in SQL_FILES])
@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_job_matches_sql_definition(result_of, settings, name, data):
    table, _ = result_of(name, data)
    expected = run_duckdb_query(load_sql(name), settings[data][1])
    assert table.column_names == expected.column_names
    assert_same_rows(table_rows(table), table_rows(expected))


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["sample"])
def test_plan_avoids_cartesian_products_and_row_wise_python_udfs(result_of, name, data):
    _, plan = result_of(name, data)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan

"""Check that all queries match their reference SQL, have scalable physical plans and handle empty tables."""

import re
from importlib import import_module

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from statloom.cli import get_entry_points
from tests.support import (
    assert_same_rows,
    data_dir,
    copy_schema_only,
    run_concurrently,
    run_duckdb_sql,
)

QUERIES = get_entry_points("query")


def get_reference_sql(name):
    package = QUERIES[name].__module__.removesuffix(".queries")
    return getattr(import_module(f"{package}.sql"), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def results(spark, rough_dir):
    """Run each query, capturing its rows and the physical plans of its final and intermediate actions."""
    plans = {name: [] for name in QUERIES}

    def with_plan_capture(action, get_df=lambda df: df):
        def wrapper(instance, *args, **kwargs):
            plan = get_df(instance)._jdf.queryExecution().executedPlan().toString()
            plans[spark.sparkContext.getLocalProperty("query")].append(plan)
            return action(instance, *args, **kwargs)

        return wrapper

    def run_query(name):
        spark.sparkContext.setLocalProperty("query", name)
        return QUERIES[name](spark, rough_dir).toArrow(), "\n".join(plans[name])

    with pytest.MonkeyPatch.context() as patch:
        for action in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                DataFrame, action, with_plan_capture(getattr(DataFrame, action))
            )
        for action in ("parquet", "csv"):
            patch.setattr(
                DataFrameWriter,
                action,
                with_plan_capture(getattr(DataFrameWriter, action), lambda w: w._df),
            )
        return run_concurrently(run_query, QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql(results, rough_dir, name):
    assert_same_rows(
        results[name].result()[0], run_duckdb_sql(get_reference_sql(name), rough_dir)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_physical_plans_avoid_unscalable_operators(results, name):
    plans = results[name].result()[1]
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plans
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return copy_schema_only(data_dir("sf0.001"), tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def empty_results(spark, empty_dir):
    return run_concurrently(
        lambda name: QUERIES[name](spark, empty_dir).toArrow(), QUERIES
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(empty_results, empty_dir, name):
    actual = empty_results[name].result()
    if get_reference_sql(name):
        assert_same_rows(actual, run_duckdb_sql(get_reference_sql(name), empty_dir))


@pytest.mark.parametrize(
    "change",
    ["id + 1 as id, x", "id, x * 1.000001 as x", "id, nullif(x, 2) as x", "int(id), x"],
)
def test_assert_same_rows_detects_differences(spark, change):
    original = spark.range(3).selectExpr("id", "double(id) as x")
    with pytest.raises(AssertionError):
        assert_same_rows(
            spark.sql(f"select {change} from {{rows}}", rows=original), original
        )

"""Verify that every query matches its SQL specification and has a scalable plan."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from roadpace.plans.catalog import QUERIES
from tests.builders import THREE_CAMERAS, require_test_data_dir, write_tables
from tests.comparison import assert_matches_sql, assert_scalable_plan


def get_specification(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def assert_matches_specification(spark, query_name, data_dir):
    """Check a query against its SQL specification. Queries without one run only on empty tables."""
    result_df = QUERIES[query_name](spark, data_dir)
    assert_scalable_plan(result_df)
    if sql := get_specification(query_name):
        assert_matches_sql(result_df, sql, data_dir)
    elif query_name == "progress_log_stream":
        assert [row.num_input_rows for row in result_df.collect()] == [0]
    else:
        assert result_df.isEmpty()


CASES = [
    (query_name, dataset)
    for query_name in QUERIES
    for dataset in (
        ("sample", "odd", "awkward", "empty")
        if get_specification(query_name)
        else ("empty",)
    )
]


@pytest.fixture(scope="module")
def written_plans_checked():
    """Check the plan of every written DataFrame, since a query may return only a plain scan."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_scalable_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="module")
def checks(
    request, spark, far_away_spark, awkward_dir, tmp_path_factory, written_plans_checked
):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), cameras=THREE_CAMERAS)
    checks_by_dataset = {
        "sample": lambda name: assert_matches_specification(
            spark, name, require_test_data_dir("sf0.01")
        ),
        "odd": lambda name: assert_matches_specification(
            spark, name, require_test_data_dir("odd")
        ),
        "awkward": lambda name: assert_matches_specification(
            far_away_spark, name, awkward_dir
        ),
        "empty": lambda name: assert_matches_specification(spark, name, empty_dir),
    }
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            query_name = item.callspec.params["name"]
            dataset = item.callspec.params["tables"]
            futures[query_name, dataset] = pool.submit(
                checks_by_dataset[dataset], query_name
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_specification(checks, name, tables):
    checks[name, tables].result()

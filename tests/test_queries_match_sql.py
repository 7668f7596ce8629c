"""Check that every query with a SQL equivalent matches DuckDB's rows, column names and types."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.pandas.types import from_arrow_schema

from keyfold.catalog import get_all_queries, get_equivalent_sql
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal_unordered,
    get_physical_plan,
    collect_rows,
    sql_result,
)

QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if get_equivalent_sql(query)
}
# Spark session config for each input dataset, keyed by fixture name.
SETTINGS = {
    "generated_dir": {},
    "odd_dir": LARGE_INPUT_CONF,
    "empty_dir": {},
    "null_dir": {"spark.sql.ansi.enabled": "false"},
}
PYTHON_UDF_QUERIES = {
    "udf_scalar",
    "udf_with_nulls",
    "udaf_combiner",
    "fold_with_operation",
    "nearest_mean_labels",
}
EXPECTED_ERRORS = {
    ("empty_dir", "reduce_sum"): "empty collection",
    ("empty_dir", "vector_reduce"): "no array to add",
    ("null_dir", "vector_reduce"): "no array to add",
}


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(dataset, name, data_dir):
        session = spark.newSession()
        for conf_key, value in SETTINGS[dataset].items():
            session.conf.set(conf_key, value)
        result_df = QUERIES[name](session, str(data_dir))
        return result_df, collect_rows(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    unique_cases = dict.fromkeys((case["tables"], case["name"]) for case in cases)
    pool = ThreadPoolExecutor(6)
    yield {
        (dataset, name): pool.submit(
            run_query, dataset, name, request.getfixturevalue(dataset)
        )
        for dataset, name in unique_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", SETTINGS)
def test_query_matches_sql(request, runs, tables, name):
    if (tables, name) in EXPECTED_ERRORS:
        with pytest.raises(PySparkException, match=EXPECTED_ERRORS[tables, name]):
            runs[tables, name].result()
        return
    result_df, rows = runs[tables, name].result()
    expected = sql_result(
        request.getfixturevalue(tables), get_equivalent_sql(QUERIES[name])
    )
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal_unordered(rows, expected.to_pylist())


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["odd_dir"])
def test_plan_has_only_equi_joins_and_no_unexpected_python_udfs(runs, tables, name):
    result_df, _ = runs[tables, name].result()
    assert not re.search(
        "NestedLoopJoin|CartesianProduct|BatchEvalPython", get_physical_plan(result_df)
    )
    assert bool(
        re.search("ArrowEvalPython|MapInArrow", get_physical_plan(result_df))
    ) == (name in PYTHON_UDF_QUERIES)

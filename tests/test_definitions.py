"""Check each registered query against its SQL definition, where one exists."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from hourwise.catalog import get_query_registry
from hourwise.definitions import load_definition, list_definition_files
from tests.awkward_fleet import generate_edge_case_tables, write_tables
from tests.comparison import assert_matches_sql

QUERIES = get_query_registry()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_definition_files()]

# Edge-case tests always run for the rollup steps and the jobs that write the feature table; the rest are opt-in.
CORE_QUERIES = {
    name
    for name, query in QUERIES.items()
    if query.__module__ == "hourwise.operators.queries"
} | {
    "hourly_features",
    "incremental_rollup",
    "chunked_backfill",
    "resume_partial_hour",
    "rollup_success_rate",
    "rollup_latency",
    "ensure_hourly_table",
    "ensure_audit_table",
    "append_hourly_features",
    "append_run_audit",
    "feature_table_upkeep",
    "pending_range",
    "stream_hourly_rollup",
}
EDGE_CASE_PARAMS = [
    pytest.param(name, marks=() if name in CORE_QUERIES else pytest.mark.exhaustive)
    for name in QUERIES
]


def run_selected_queries(request, test_func, spark, data_dir) -> dict[str, Future]:
    """Run the queries selected for ``test_func`` and compare each with its SQL definition, if any.

    Queries run concurrently because each is too small to use all cores.
    Each future returns the result DataFrame and its row count, or re-raises the failure.
    """

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        row_count = (
            assert_matches_sql(result_df, load_definition(name), data_dir)
            if name in QUERIES_WITH_SQL
            else len(result_df.collect())
        )
        return result_df, row_count

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_dir):
    return run_selected_queries(request, test_sample_tables, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )
    return run_selected_queries(request, test_awkward_tables, spark, data_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    return run_selected_queries(
        request,
        test_empty_tables,
        spark,
        write_tables(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables(on_sample_tables, name, capsys):
    result_df, row_count = on_sample_tables[name].result()
    assert row_count > 0
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize("name", EDGE_CASE_PARAMS)
def test_awkward_tables(on_awkward_tables, name):
    _, row_count = on_awkward_tables[name].result()
    assert name in QUERIES_WITH_SQL or row_count > 0


@pytest.mark.parametrize("name", EDGE_CASE_PARAMS)
def test_empty_tables(on_empty_tables, name):
    _, row_count = on_empty_tables[name].result()
    assert name in QUERIES_WITH_SQL or row_count == 0

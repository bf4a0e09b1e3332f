"""Tests that each query matches its reference SQL, where defined, on typical, edge-case and empty data."""

import importlib
import inspect
import pkgutil

import pytest

import orderlake.queries
from orderlake.queries import dumps, maintenance, shared_sql, streams
from orderlake.sources.parallel import run_in_parallel
from tests.comparison import assert_matches_sql, run_sql


def _discover_queries() -> list[tuple]:
    queries = []
    for module_info in pkgutil.iter_modules(
        orderlake.queries.__path__, "orderlake.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_query = "data_dir" in inspect.signature(
                function
            ).parameters and not name.startswith("_")
            if is_query and (function.__module__, function.__name__) == (
                module.__name__,
                name,
            ):
                queries.append((function, getattr(module, f"{name.upper()}_SQL", None)))
    return queries


WITH_SQL = [
    pytest.param(query, sql, id=query.__name__)
    for query, sql in _discover_queries()
    if sql
]
WITHOUT_SQL = [query for query, sql in _discover_queries() if not sql]


@pytest.fixture(params=["small_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(("query", "sql"), WITH_SQL)
def test_query_matches_reference_sql(
    spark, small_data, awkward_data, empty_data, query, sql
):
    def check_dataset(data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    run_in_parallel(spark, check_dataset, [small_data, awkward_data, empty_data])


@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_input(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


@pytest.mark.parametrize("query", [dumps.orders_load, streams.stream_dump_files])
def test_file_load_assigns_unique_id_to_each_distinct_valid_order(
    spark, data_dir, query
):
    orders_df = query(spark, data_dir)
    assert_matches_sql(orders_df.drop("id"), data_dir, shared_sql.DUMP_CONTENTS)
    ids = [row.id for row in orders_df.collect()]
    assert None not in ids and len(set(ids)) == len(ids)


def test_orders_merge_preserves_existing_ids_and_assigns_unused_ids_to_new_rows(
    spark, data_dir
):
    merged_df = maintenance.orders_merge(spark, data_dir)
    assert_matches_sql(merged_df.drop("id"), data_dir, maintenance.MERGED_CONTENTS_SQL)
    rows = merged_df.collect()
    reserved_ids = {None} | {
        stored_id for (stored_id,) in run_sql(data_dir, "SELECT id FROM stored_orders")
    }
    assert len({row.id for row in rows}) == len(rows)
    assert all(
        row.id not in reserved_ids if row.stored_id is None else row.id == row.stored_id
        for row in rows
    )

"""Tests that each query with reference SQL returns the same rows as DuckDB, including edge cases."""

import importlib

import pytest

from labelmill.cli import get_named_queries
from tests.support import assert_matches_sql, physical_plan

QUERIES = get_named_queries()


def get_reference_sql(query_name):
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, awkward_tables, capsys, name):
    result_df = QUERIES[name](spark, awkward_tables)
    plan = physical_plan(result_df, capsys)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    assert_matches_sql(result_df, get_reference_sql(name), awkward_tables)

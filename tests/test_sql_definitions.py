"""Tests that each query with a SQL definition matches that definition's result in DuckDB."""

import pytest

from scoreloom.plans.catalog import sql_definitions
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, run_queries, sample_dir, run_duckdb_sql

DEFINITIONS = sql_definitions()


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return sample_dir("sf0.01")
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_queries(spark, DEFINITIONS, data_dir)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(results, data_dir, name):
    actual = results[name].result()
    assert actual.num_rows, "these tables would not show a difference"
    assert_same_rows(actual, run_duckdb_sql(DEFINITIONS[name], data_dir))

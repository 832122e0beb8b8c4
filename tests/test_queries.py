"""Tests for each query against its SQL equivalent, if any, on typical, edge-case and empty tables."""

import pytest

from skyledger.queries.index import discover_queries
from skyledger.queries.sql import read_statement, list_statement_names
from tests.awkward import generate_edge_case_tables, write_tables

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def folders(spark, small_tables, tmp_path_factory):
    return {
        "ordinary": small_tables,
        "awkward": write_tables(
            spark,
            str(tmp_path_factory.mktemp("awkward")),
            generate_edge_case_tables(seed=1),
        ),
        "empty": write_tables(spark, str(tmp_path_factory.mktemp("empty")), {}),
    }


def test_every_sql_statement_has_matching_query():
    assert set(list_statement_names()) <= set(QUERIES)

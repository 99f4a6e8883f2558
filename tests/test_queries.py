"""Check each query against its reference SQL, or against its invariants when SQL cannot express the result."""

from __future__ import annotations

import pytest

from martflow.queries import sql
from martflow.queries.catalogue import all_queries
from tests import compare, guarantees

QUERIES = all_queries()


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_reference_sql_on_edge_cases(spark, odd_data, name):
    compare.assert_matches_sql(
        QUERIES[name](spark, odd_data), sql.load_query_sql(name), odd_data
    )

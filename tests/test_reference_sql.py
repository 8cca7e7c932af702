"""Every query with reference SQL returns the same rows as DuckDB on the shared tables."""

import pytest

from pubtrace import queries as Q
from pubtrace.plans.oracle_sql import oracle_queries
from pubtrace.testing.compare import diff

CASES = sorted(oracle_queries().items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    problem = diff(getattr(Q, name)(spark, data_dir), data_dir, sql)
    assert problem is None, problem

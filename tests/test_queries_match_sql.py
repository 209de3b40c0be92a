"""Test that every query with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from kindred.queries.catalog import MODULES
from tests.support import assert_same_table, data_folder, run_sql

CASES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        statement,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_its_sql(spark, query, statement):
    data_dir = data_folder("sf0.01")
    assert_same_table(query(spark, data_dir).toArrow(), run_sql(statement, data_dir))

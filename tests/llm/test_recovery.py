"""Operators that number, order or salt rows give the same result when shuffle files are lost on the way."""

import pytest

from kindred.llm import queries
from tests.failures import losing_shuffle_files
from tests.llm.corpus import count_by_row
from tests.support import assert_same_table, run_sql


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        pytest.param(
            queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL, id="exact"
        ),
        pytest.param(
            queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL, id="near"
        ),
        pytest.param(queries.best_matches, queries.BEST_MATCHES_SQL, id="search"),
    ],
)
def test_copies_and_matches_are_still_found(spark, folder, report, statement):
    with losing_shuffle_files(spark) as hit:
        found = report(spark, folder).toArrow()
    assert hit
    assert_same_table(found, run_sql(statement, folder))


@pytest.mark.parametrize(
    "report", [queries.source_mix, queries.repeated_passages, queries.token_alignments]
)
def test_a_report_equals_an_undisturbed_run(spark, folder, report):
    with losing_shuffle_files(spark) as hit:
        found = count_by_row(report(spark, folder))
    assert hit
    assert found == count_by_row(report(spark, folder))


def test_every_proof_equals_that_of_an_undisturbed_run(spark, folder):
    with losing_shuffle_files(spark) as hit:
        found = queries.manifest_entries(spark, folder).collect()
    assert hit
    assert sorted(found) == sorted(queries.manifest_entries(spark, folder).collect())

"""The ready-made reports equal their SQL, and cope with odd and with empty tables."""

import pytest

from kindred.llm import queries
from kindred.llm.__main__ import main
from tests.llm.corpus import EDGE_CASE_ROWS, count_by_row
from tests.support import assert_same_table, run_sql

REPORTS_WITH_SQL = {
    queries.quality_verdicts: queries.BASE_STATISTICS_SQL,
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
    queries.best_matches: queries.BEST_MATCHES_SQL,
}
REPORTS_WITHOUT_SQL = [
    queries.quality_scores,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.token_digests,
    queries.source_mix,
    queries.language_predictions,
    queries.manifest_entries,
    queries.token_alignments,
]


@pytest.mark.parametrize("tables", ["folder", "odd_folder"])
@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_a_report_matches_its_sql(spark, request, report, tables):
    folder = request.getfixturevalue(tables)
    expected = run_sql(REPORTS_WITH_SQL[report], folder)
    assert_same_table(
        report(spark, folder).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize("report", REPORTS_WITHOUT_SQL)
def test_every_odd_row_gets_a_complete_result(spark, odd_folder, report):
    found = report(spark, odd_folder).drop("source").collect()
    assert count_by_row([row[:1] for row in found]) == count_by_row(
        [row[:1] for row in EDGE_CASE_ROWS]
    )
    assert all(None not in row[1:] for row in found)


@pytest.mark.parametrize("report", [*REPORTS_WITH_SQL, *REPORTS_WITHOUT_SQL])
def test_empty_tables_give_empty_reports(spark, empty_folder, report):
    assert report(spark, empty_folder).collect() == []


def test_the_command_line_saves_a_report_and_refuses_to_overwrite_it(
    spark, odd_folder, tmp_path
):
    arguments = ["url_verdicts", odd_folder, f"{tmp_path}/out"]
    main(arguments)
    assert (
        spark.read.parquet(f"{tmp_path}/out").filter("verdict = 'block'").count() == 2
    )
    with pytest.raises(FileExistsError):
        main(arguments)

"""Test readers against literal text input and writers against their exact output."""

import re
from itertools import product

import numpy as np
import pytest

from kindred.operators.clustering.model import to_centroid_table
from kindred.sources import centroids, points
from kindred.sources.quarantine import BadInputError
from kindred.sources.tables import create_small_dataframe
from tests.support import rows, read_output_text

# The malformed lines in this module are synthetic test data.
ADJACENCY_LINE_CASES = {
    "1\t2,3,2,1": (1, [2, 3, 2, 1]),
    "7": (7, []),
    "8\t": (8, []),
    "+009\t,-0,,000000000000000000000004,": (9, [0, 4]),
    "1\t\t2,x": (1, []),
    "-9223372036854775808\t9223372036854775807\tanything": (-(2**63), [2**63 - 1]),
    "": "blank",
    " \t ": "blank",
    "\t1": "bad_owner",
    "1 \t2": "bad_owner",
    "1,2": "bad_owner",
    "١\t2": "bad_owner",
    "1 ": "bad_owner",
    "9223372036854775808\t1": "bad_owner",
    "1\t2, 3": "bad_friend",
    "1\t2.0": "bad_friend",
    "1\t2,+": "bad_friend",
    "1\t2-3": "bad_friend",
    "1\t2\u0085": "bad_friend",
    "1\t9223372036854775808": "bad_friend",
}
POINT_LINE_CASES = {
    "1 2": [1, 2],
    "+.5 -5. junk": [0.5, -5],
    "1E2 1e-999 ": [100, 0],
    "": ("short", None),
    "1": ("short", None),
    "1\t2": ("short", None),
    "1 ": ("bad_value", 1),
    "1  2": ("bad_value", 1),
    " 1 2": ("bad_value", 0),
    "1,5 2": ("bad_value", 0),
    "1 NaN": ("bad_value", 1),
    "-Infinity 2": ("bad_value", 0),
    "1 1e999": ("bad_value", 1),
    "1e999 x": ("bad_value", 0),
    "1 2f": ("bad_value", 1),
    "0x1p3 2": ("bad_value", 0),
    ". 2": ("bad_value", 0),
    "1 2 ": ("bad_value", 1),
}


def make_lines_table(spark, lines):
    return create_small_dataframe(
        spark, [(line, line) for line in lines], "text STRING, line STRING"
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient casts"])
def cast_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parses_and_validates_point_lines(spark, cast_mode):
    result = points.parse_points(make_lines_table(spark, POINT_LINE_CASES), dims=2)
    errors_by_line = {
        row.line: (row.reason, row.bad_dim) for row in result.bad.collect()
    }
    assert dict(result.good.collect()) | errors_by_line == POINT_LINE_CASES


def test_short_tokens_parse_if_and_only_if_they_are_decimal_literals(spark):
    tokens = [
        "".join(chars)
        for length in range(6)
        for chars in product("1eE.+-", repeat=length)
    ]
    decimal_pattern = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    actual = dict(
        points.parse_points(make_lines_table(spark, tokens), dims=1).good.collect()
    )
    assert actual == {
        token: [float(token)] for token in tokens if decimal_pattern.fullmatch(token)
    }


def test_validates_typed_vectors(spark, cast_mode):
    vectors = [
        [1.0, 2.0, np.nan],
        None,
        [],
        [np.nan],
        [1.0, None],
        [np.nan, None],
        [1.0, -np.inf],
        [None, None],
    ]
    result = points.check_vectors(
        create_small_dataframe(
            spark, list(enumerate(vectors)), "id INT, features ARRAY<FLOAT>"
        ),
        2,
    )
    assert rows(result.good) == [(0, [1.0, 2.0])]
    assert [row[1:] for row in rows(result.bad.drop("features"))] == [
        ("missing", None),
        *[("short", None)] * 2,
        *[("bad_value", 1), ("bad_value", 0)] * 2,
    ]


def test_centroid_files_are_validated_on_first_k_lines(spark, tmp_path):
    contents = {
        "good": "1 2 x\r\n1 2\n# comment",
        "short": "1 2\n",
        "broken": "1 2\n3 ?\n5 6\n",
        "gap": "\n1 2\n3 4",
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    result = centroids.read_centroid_files(spark, str(tmp_path), k=2, dims=2)
    assert rows(result.good) == [("good", 0, [1, 2]), ("good", 1, [1, 2])]
    assert rows(result.bad) == [
        ("broken", "line 1 is bad_value at field 1"),
        ("gap", "line 0 is short"),
        ("short", "1 lines instead of 2"),
    ]
    for path in [tmp_path / "short", tmp_path / "broken", tmp_path]:
        with pytest.raises(BadInputError):
            centroids.read_centroids(spark, str(path), k=2, dims=2)


def test_centroids_are_formatted_to_five_decimals_from_dataframes_and_arrays(
    spark, tmp_path
):
    matrix = np.array([[0.000035, -0.015625], [-1e-9, 1.25e15], [2.000005, 12345678.9]])
    expected = (
        "0.00004 -0.01563\n0.00000 1250000000000000.00000\n2.00001 12345678.90000\n"
    )
    centroids.write_centroids(
        to_centroid_table(spark, matrix).repartition(3), f"{tmp_path}/out"
    )
    assert (
        read_output_text(tmp_path / "out")
        == centroids.format_centroid_file(matrix)
        == expected
    )
    assert rows(centroids.read_centroids(spark, f"{tmp_path}/out", k=1, dims=2)) == [
        (0, [0.00004, -0.01563])
    ]


def test_empty_centroid_file_is_reported_as_invalid(spark, tmp_path):
    (tmp_path / "empty +%.txt").touch()
    (tmp_path / "whole +%.txt").write_text("1 2\n")
    result = centroids.read_centroid_files(spark, str(tmp_path), k=1, dims=2)
    assert rows(result.good) == [("whole +%.txt", 0, [1, 2])]
    assert rows(result.bad) == [("empty +%.txt", "0 lines instead of 1")]

"""Helpers for comparing results."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def data_folder(name: str) -> str:
    """One of the generated data folders, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def rows(table: DataFrame) -> list[tuple]:
    """All rows as plain tuples, in a fixed order."""
    return sorted(
        (tuple(row) for row in table.collect()),
        key=lambda row: [(v is None, v) for v in row],
    )


def read_output_text(folder: str | Path) -> str:
    """The content of a folder's visible files, in the order of their names."""
    return "".join(path.read_text() for path in sorted(Path(folder).glob("[!._]*")))


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run ``statement`` in DuckDB over the tables of ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Same columns, types and rows in any order. Doubles may differ by the order of summation."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    doubles_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order = [(field.name, "ascending") for field in doubles_last]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for field in doubles_last:
        found, wanted = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert found.is_null().equals(wanted.is_null()), field.name
            np.testing.assert_allclose(
                found.to_numpy(), wanted.to_numpy(), 1e-9, 1e-11, err_msg=field.name
            )
        elif not found.equals(wanted):
            at = next(at for at, (a, b) in enumerate(zip(found, wanted)) if a != b)
            raise AssertionError(
                f"{actual.slice(at, 1).to_pylist()} != {expected.slice(at, 1).to_pylist()}"
            )


@contextmanager
def shuffled_megabytes(spark: SparkSession) -> Iterator[list[float]]:
    """Yields a list that, once the block has ended, holds what its jobs have written to shuffles."""
    context = spark.sparkContext._jsc.sc()

    def so_far() -> float:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite() / 1e6

    found, before = [], so_far()
    yield found
    found.append(so_far() - before)

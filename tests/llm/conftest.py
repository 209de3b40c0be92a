import math

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, write_data_folder
from tests.support import data_folder


@pytest.fixture(scope="session")
def folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def corpus(folder):
    """Return the generated documents merged with their labels, keyed by ``doc_id``."""
    labels_by_id = {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }
    docs = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    return {row["doc_id"]: row | labels_by_id.get(row["doc_id"], {}) for row in docs}


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_data_folder(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    lang_source_pairs = [("en", "a"), (None, None), ("de", "b")]
    docs = [
        (*row, *lang_source_pairs[i % 3], None) for i, row in enumerate(EDGE_CASE_ROWS)
    ]
    labels = [
        (1, 0, 1),
        (2, None, None),
        *[(6, 1, 0)] * 2,
        (7, 0, 1),
        (7, 1, 0),
        (8, 1, 1),
        (None, 1, 1),
        (5, 9, 9),
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "HTTP://WWW.Example.COM/en/x?y",
        "a://net",
        "x://b.net/es/#/fr/",
        "://com/",
    ]
    pages = [(i // 2 or None, url, None) for i, url in enumerate(urls)] * 2
    vectors = [
        [0.5, -0.25],
        None,
        [],
        [0.5, None],
        [math.nan, 1.0],
        [0.5, -0.25],
        [-math.inf],
    ]
    vectors += [[-1.0, 0.01, 3.0], [0.0]]
    embeddings = [(10 * i, vector) for i, vector in enumerate(vectors * 2)] * 2 + [
        (None, [1.0]),
        (-20, [2.0]),
    ]
    tables = {
        "documents": docs,
        "labels": labels,
        "pages": pages,
        "embeddings": embeddings,
    }
    return write_data_folder(spark, tmp_path_factory.mktemp("odd"), **tables)

"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from kindred.llm.tables import SCHEMAS
from kindred.sources.tables import create_small_dataframe

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = """row id id_hash text_hash serial digest rank lot label size count bytes start node n tokens
    score Kept rule host path ids spans taken epoch n_words margin _salt""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, letters="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


# (doc_id, text) rows covering nulls, blanks, unusual characters, very long text, duplicate ids and duplicate rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "123 ... \x00 !!"),
    (5, "Ünïcödé İstanbul ΣΟΦΟΣ 漢字 😀 a\u00a0b \u2028 e\u0301 ▁"),
    (6, generate_text("long", 120_000)),
    (7, "x" * 50_000),
    (8, generate_text("repeated row", 70)),
    (8, generate_text("repeated row", 70)),
    (8, generate_text("repeated id", 70)),
    (None, generate_text("no id", 70)),
    (None, generate_text("repeated row", 70)),
    (None, None),
    (None, None),
    (-(2**63), "a"),
    (2**63 - 1, "a"),
]


def make_documents(spark, rows):
    """Create a DataFrame of ``(doc_id, text)`` rows."""
    return create_small_dataframe(spark, list(rows), "doc_id BIGINT, text STRING")


def make_numbered_documents(spark, texts):
    return make_documents(spark, enumerate(texts))


def labels(spark, rows, label_col):
    return create_small_dataframe(spark, list(rows), f"doc_id BIGINT, {label_col} INT")


def with_clashing_columns(df):
    """Add columns whose names collide with operator columns, plus a map column whose name needs quoting."""
    extra_columns = {name: lit("extra") for name in CLASHING_NAMES}
    return df.withColumns(extra_columns | {"a.b c": create_map(lit("k"), lit(0.5))})


def count_by_row(data):
    """Count the occurrences of each row in a DataFrame or list."""
    return Counter(map(tuple, data if isinstance(data, list) else data.collect()))


def write_data_folder(spark, path, **tables):
    """Write every table to ``path`` as Parquet, leaving those not given in ``tables`` empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_small_dataframe(spark, tables.get(name, []), schema).toArrow(),
            path / f"{name}.parquet",
        )
    return str(path)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

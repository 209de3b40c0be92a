"""Helpers for adding result columns to a corpus with an arbitrary schema.

Operators return the input columns followed by their result columns. A result column replaces any input
column of the same name, and no other names are reserved. Ids may be null or duplicated.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kindred.llm.arrays import chunk_ranges
from kindred.plans.skew import top_n

# Approximate bytes of text per kernel call, which bounds memory use. Longer texts are not split.
CHUNK_BYTES = 1 << 19
# Default Arrow batch size, used unless the session configures its own. The JVM and the
# Python worker each hold several copies of a batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 23
# Minimum size counted per row, which also caps the number of rows in a chunk.
ROW_BYTES = 1 << 10
# Composite join key, shared by rows with the same id and text.
ROW_KEY = ["id_hash", "text_hash"]

Kernel = Callable[..., Mapping[str, np.ndarray | pa.Array | list]]


def with_computed_columns(
    docs: DataFrame,
    kernel: Kernel,
    inputs: list[Column],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to chunks of ``inputs``.

    Chunks are sized by the first input, a text or list column. Only ``inputs`` are sent to the Python
    worker. Sets the session's Arrow batch size to ``BATCH_BYTES`` if it is not already configured.
    """
    if docs.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_schema))

    def compute(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(columns[0].type)
                else pc.binary_length
            )
            sizes = np.maximum(length_fn(columns[0]).fill_null(0).to_numpy(), ROW_BYTES)
            for start, end in chunk_ranges(sizes, chunk_bytes):
                outputs = kernel(*(column[start:end] for column in columns))
                yield pa.StructArray.from_arrays(
                    [pa.array(outputs[f.name], f.type) for f in fields], fields=fields
                )

    # Wrap the UDF in a generator so it is evaluated once, however many filters and projections use its results.
    result_struct = explode(array(arrow_udf(compute, result_schema)(*inputs)))
    return _append_result_columns(docs, "*", result_struct, result_schema.names)


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct to avoid name collisions with the added ``columns``."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse :func:`pack_rows`, keeping the added columns named in ``result_cols``."""
    return _append_result_columns(
        packed_df, "row.*", struct(*result_cols), list(result_cols)
    )


def row_key_columns(id_col: str, text_col: str) -> dict[str, Column]:
    """Return the hash expression for each ``ROW_KEY`` column."""
    return dict(zip(ROW_KEY, (xxhash64(id_col), xxhash64(text_col))))


def select_row_keys(
    docs: DataFrame, id_col: str, text_col: str, **columns: Column
) -> DataFrame:
    """Select only each row's ``ROW_KEY`` and the given ``columns``."""
    return docs.select(
        *(
            column.alias(name)
            for name, column in (row_key_columns(id_col, text_col) | columns).items()
        )
    )


def select_one_row_per_key(
    docs: DataFrame, keys_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Deterministically select one row of ``docs`` for each ``ROW_KEY`` in ``keys_df``."""
    non_text_fields = col("row").dropFields(f"`{text_col}`").cast("string")
    rows = pack_rows(docs, **row_key_columns(id_col, text_col)).withColumn(
        "tie_break", xxhash64(non_text_fields)
    )
    return (
        top_n(rows, ROW_KEY, "tie_break", 1)
        .join(keys_df.select(*ROW_KEY), ROW_KEY, "left_semi")
        .select("row.*")
    )


def _append_result_columns(
    df: DataFrame, input_cols: str, result_struct: Column, result_cols: list[str]
) -> DataFrame:
    temp_col = f"results_{uuid.uuid4().hex}"
    return (
        df.select(input_cols, result_struct.alias(temp_col))
        .drop(*result_cols)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )

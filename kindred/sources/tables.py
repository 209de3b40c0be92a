"""Schemas and I/O for the Parquet tables in a data directory, and helpers for small model tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_EVENT_TIMESTAMP_FIELDS = "event_ts TIMESTAMP_NTZ, received_ts TIMESTAMP_NTZ"

SCHEMAS = {
    "adjacency_lines": "line_id BIGINT, file_name STRING, line STRING",
    "friend_lists": "user_id BIGINT, friends ARRAY<BIGINT>",
    "friend_events": f"event_id BIGINT, user_id BIGINT, friend_id BIGINT, action STRING, {_EVENT_TIMESTAMP_FIELDS}",
    "point_lines": "line_id BIGINT, file_name STRING, line STRING",
    "point_vectors": "point_id BIGINT, user_id BIGINT, features ARRAY<DOUBLE>, topic STRING",
    "point_events": f"event_id BIGINT, point_id BIGINT, action STRING, features ARRAY<DOUBLE>, {_EVENT_TIMESTAMP_FIELDS}",
    "centroid_lines": "file_name STRING, line_no BIGINT, line STRING",
    "start_centroids": "start_set STRING, cluster_id BIGINT, centroid ARRAY<DOUBLE>",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema to skip schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_model(model_dir: str, **tables: DataFrame) -> None:
    """Write each small model table to ``<model_dir>/<name>`` as a single Parquet file."""
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{model_dir}/{name}")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local ``rows`` via Arrow, so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = [
        pa.array([row[i] for row in rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema), spark_schema)

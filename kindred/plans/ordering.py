"""Distributed row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.plans.layout import task_count
from kindred.plans.scratch import measured


def with_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its key group, and the group size as ``width``.

    Rows are sorted ascending by ``order_by``, nulls first. They are range-partitioned, and each partition is
    offset by the group's row count in earlier partitions, so no task has to sort a whole group. ``keys`` must
    not be null, and ``df`` is read twice.
    """
    ordered = df.repartitionByRange(
        task_count(df.sparkSession), *keys, *order_by
    ).sortWithinPartitions(*keys, *order_by)
    # Materialize the generated ids so that a task retry cannot change them.
    numbered = measured(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    offsets = (
        numbered.groupBy(*keys, "_range")
        .agg(expr("max(_serial) AS last"), expr("count(*) AS n"))
        .selectExpr(
            *keys,
            "_range",
            f"sum(n) OVER ({partition_clause} ORDER BY _range) - last - 1 AS _offset",
            f"sum(n) OVER ({partition_clause}) AS width",
        )
    )
    with_offsets = numbered.join(offsets, [*keys, "_range"], "left")
    return with_offsets.selectExpr(
        *df.columns, "_serial + _offset AS position", "width"
    )

"""Compute the multiset difference of two tables, only scanning the parts that match.

Both tables are first checksummed by key range. Only rows in ranges with mismatched checksums are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from kindred.operators.graph.links import explode_links
from kindred.plans.scratch import measured

# Ids that differ only in this many low bits belong to the same range.
RANGE_BITS = 8
# Ranges are hashed into buckets (slots), and the ids of mismatched buckets are broadcast.
SLOTS, MAX_SLOTS = 1 << 16, 1 << 22


def find_rows_in_mismatched_ranges(
    left: DataFrame, right: DataFrame, id_col: str, num_buckets: int = SLOTS
) -> DataFrame:
    """Return the rows in ``id_col`` ranges where the tables differ, with ``sign`` 1 for left and -1 for right.

    A bucket's checksum sums two 64-bit hashes per row, as decimals to avoid overflow. Sums are
    order-independent and account for duplicates.
    """
    if not 1 <= num_buckets <= MAX_SLOTS:
        raise ValueError(f"slots must be between 1 and {MAX_SLOTS}, got {num_buckets}")
    combined = left.withColumn("sign", lit(1)).unionByName(
        right.withColumn("sign", lit(-1))
    )
    combined = combined.withColumn(
        "_slot", pmod(xxhash64(shiftright(id_col, RANGE_BITS)), lit(num_buckets))
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        column for name in left.columns for column in (isnull(name), col(name))
    ]
    hashes = (
        xxhash64(lit(seed), *hash_inputs).cast("decimal(19, 0)") for seed in range(2)
    )
    checksum_diffs = combined.groupBy("_slot").agg(
        array(*(F.sum(col("sign") * row_hash) for row_hash in hashes)).alias("sums")
    )
    mismatched_buckets = measured(
        checksum_diffs.filter("sums[0] != 0 OR sums[1] != 0").select("_slot")
    )
    return combined.join(broadcast(mismatched_buckets), "_slot", "left_semi").drop(
        "_slot"
    )


def multiset_difference(
    left: DataFrame, right: DataFrame, id_col: str, num_buckets: int = SLOTS
) -> DataFrame:
    """Return the distinct rows whose counts, ``n_left`` and ``n_right``, differ. Nulls compare as equal.

    Both tables must have the same columns, and ``id_col`` must be an integer. Each table is read twice.
    """
    counts = expr("count_if(sign > 0) AS n_left"), expr("count_if(sign < 0) AS n_right")
    return (
        find_rows_in_mismatched_ranges(left, right, id_col, num_buckets)
        .groupBy(*left.columns)
        .agg(*counts)
        .filter("n_left != n_right")
    )


def diff_links(
    imported: DataFrame, stored: DataFrame, num_buckets: int = SLOTS
) -> DataFrame:
    """Return ``(user_id, friend_id, n_text, n_table)`` for links whose counts differ between two friend list tables."""
    differences = multiset_difference(
        explode_links(imported), explode_links(stored), "user_id", num_buckets
    )
    return differences.withColumnsRenamed({"n_left": "n_text", "n_right": "n_table"})

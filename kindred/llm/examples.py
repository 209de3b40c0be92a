"""Labelled example sampling and holdout splits for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, crc32, expr, lit, xxhash64

from kindred.plans.skew import top_n

# Example ids are broadcast, at a cost of tens of bytes each.
MAX_EXAMPLES = 1_000_000


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``folds``, equals ``fold``. False for a null id."""
    return (crc32(col(id_col).cast("string").cast("binary")) % folds).eqNullSafe(fold)


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the ``text`` and boolean ``label`` of up to ``max_examples`` labelled ids, sampled by id hash.

    Only the sampled ids are broadcast, so the corpus is scanned but not shuffled. Ids that are null, have no
    0 or 1 label, or have both are excluded. A null text is treated as empty, a duplicate id yields one of its
    texts, and identical texts are deduplicated. ``lot``, a hash of the text, gives a deterministic random order.
    """
    if not 1 <= max_examples <= MAX_EXAMPLES:
        raise ValueError(
            f"max_examples must be between 1 and {MAX_EXAMPLES}, got {max_examples}"
        )
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).try_cast("double").alias("label")
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(
            expr("max(label) = 1 AS label"),
            expr("min(label) = max(label) AS unanimous"),
        )
        .filter("unanimous")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(
        col(id_col).alias("id"), coalesce(text_col, lit("")).alias("text")
    )
    examples = texts.join(broadcast(sampled_labels), "id").withColumn(
        "lot", xxhash64("text")
    )
    one_per_id = top_n(examples, ["id"], "lot", 1).drop("rank")
    return top_n(one_per_id, ["lot"], "id", 1).select("lot", "text", "label")

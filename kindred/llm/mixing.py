"""Mix corpus sources to target weights, with exact word budgets.

Each source is ordered pseudorandomly by a seeded hash of its documents. It is repeated for as many full epochs
as fit in its budget, followed by a partial epoch that ends at the word where the budget runs out. The running
totals that locate this cutoff are computed per hash range, so no task has to sort an entire source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    expr,
    get,
    greatest,
    lit,
    shiftright,
    spark_partition_id,
    split,
    when,
    xxhash64,
)

from kindred.llm.rows import pack_rows, unpack_rows
from kindred.llm.words import WHITESPACE_CHARS, word_count
from kindred.plans.layout import task_count
from kindred.plans.scratch import ScratchScope, measured

# Use several hash ranges per source and task to reduce skew from hash partitioning.
RANGES_PER_TASK = 4

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and the amount sampled (``taken``).

    ``size`` defaults to the word count, and null counts as 0. The total budget, ``share`` times the corpus size, is
    split across sources by ``weights``, a DataFrame of ``source`` and ``weight``. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources by weight. Each source
    contributes its target rounded to an integer, and ``taken`` is summed over all epochs.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and multiple
    weights for a source are summed. Duplicate rows count as separate documents. The result depends only on the
    rows and ``seed``, not on partitioning. Texts are never truncated when counting, empty input gives empty
    output, and existing columns with the same name as an output column are overwritten.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError("share must not be negative and max_epochs must be at least 1")
    sort_hash = xxhash64(lit(seed), id_col, text_col)
    range_bits = (RANGES_PER_TASK * task_count(docs.sparkSession)).bit_length()
    rows = pack_rows(
        docs,
        source=_null_safe_source_key(col(source_col)),
        size=(
            word_count(col(text_col))
            if size is None
            else greatest(size.cast("long"), lit(0))
        ),
        lot=sort_hash,
        lot_range=shiftright(sort_hash, 64 - range_bits),
    )
    with ScratchScope(docs.sparkSession) as scope:
        range_sizes = measured(
            rows.groupBy("source", "lot_range").agg(expr("sum(size) AS size"))
        )
        range_offset = f"sum(size) OVER (PARTITION BY source ORDER BY lot_range {_PRECEDING_ROWS_FRAME}) AS before_range"
        targets = _allocate_targets(range_sizes, weights, share, max_epochs)
        ranges = scope.keep(
            range_sizes.selectExpr("source", "lot_range", range_offset).join(
                targets, "source"
            )
        )

    row_offset = f"sum(size) OVER (PARTITION BY source, lot_range ORDER BY lot, size {_PRECEDING_ROWS_FRAME})"
    with_offsets = rows.join(ranges, ["source", "lot_range"], "left").selectExpr(
        "*",
        f"coalesce(before_range, 0) + coalesce({row_offset}, 0) AS before",
        "bigint(round(target)) AS budget",
    )
    partial_epoch_size = "least(size, greatest(budget % source_size - before, 0))"
    sampled_size = expr(
        f"IF(source_size = 0, 0, budget DIV source_size * size + {partial_epoch_size})"
    )
    return unpack_rows(
        with_offsets.withColumn("taken", sampled_size),
        "size",
        "source_size",
        "target",
        "taken",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    with_epoch: bool = True,
) -> DataFrame:
    """Return the mixed corpus, with one copy of a row per zero-based ``epoch`` in which :func:`plan_mix` samples it.

    The row that exhausts a source's budget is truncated after the last sampled word. Rows without words
    are never sampled. If ``with_epoch`` is false, no column is added or overwritten.
    """
    nested_cols = {
        "source_col": f"row.`{source_col}`",
        "id_col": f"row.`{id_col}`",
        "text_col": f"row.`{text_col}`",
    }
    plan = plan_mix(
        pack_rows(docs),
        weights,
        share=share,
        max_epochs=max_epochs,
        seed=seed,
        **nested_cols,
    )
    epochs = plan.filter("taken > 0").withColumn(
        "epoch", expr("explode(sequence(0, int((taken - 1) DIV size)))")
    )
    text = col(nested_cols["text_col"])
    n_remaining = expr("taken - epoch * size")
    words = split(text, f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])")
    truncated_text = when(
        n_remaining < col("size"),
        array_join(F.slice(words, 1, n_remaining.cast("int")), ""),
    ).otherwise(text)
    mixed = epochs.withColumn(
        "row", col("row").withField(f"`{text_col}`", truncated_text)
    )
    return unpack_rows(mixed, "epoch") if with_epoch else mixed.select("row.*")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted in code point order with nulls last."""
    sources = (
        docs.select(col(source_col).alias("source"))
        .distinct()
        .repartitionByRange(asc_nulls_last("source"))
    )
    sources = measured(sources.withColumn("part", spark_partition_id()))
    # The global window sees only one row per partition, regardless of the number of sources.
    partition_offsets = (
        sources.groupBy("part")
        .count()
        .selectExpr(
            "part", f"sum(count) OVER (ORDER BY part {_PRECEDING_ROWS_FRAME}) AS before"
        )
    )
    source_idx = expr(
        "coalesce(before, 0) + row_number() OVER (PARTITION BY part ORDER BY source NULLS LAST) - 1"
    )
    weight = get(
        lit([float(value) for value in cycle]), (source_idx % len(cycle)).cast("int")
    )
    return sources.join(broadcast(partition_offsets), "part").select(
        "source", weight.alias("weight")
    )


def _null_safe_source_key(source: Column) -> Column:
    """Wrap the source in an array to make it a null-safe join key."""
    return array(source.cast("string"))


def _allocate_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``.

    Uses water-filling: raise the words per unit of weight until the budget is met. Each step caps at least one more source.
    """
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key(col("source")).alias("source"))
        .agg(expr("double(sum(weight)) AS weight"))
    )
    sources = measured(
        sizes.groupBy("source")
        .agg(expr("sum(size) AS source_size"))
        .join(source_weights, "source", "left")
        .selectExpr(
            "source", "source_size", "weight", f"{max_epochs} * source_size AS cap"
        )
    )
    uncapped_budget, uncapped_weight = 0.0, 1.0
    while True:
        is_capped = f"cap * {uncapped_weight!r}D <= weight * {uncapped_budget!r}D"
        next_budget, next_weight = sources.selectExpr(
            f"{float(share)!r}D * sum(source_size) - sum(IF({is_capped}, cap, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if (
            not next_weight
            or next_budget / next_weight <= uncapped_budget / uncapped_weight
        ):
            break
        uncapped_budget = next_budget
        uncapped_weight = next_weight
    target = f"least(double(cap), coalesce(weight, 0) * {uncapped_budget!r}D / {uncapped_weight!r}D)"
    return sources.selectExpr("source", "source_size", f"{target} AS target")

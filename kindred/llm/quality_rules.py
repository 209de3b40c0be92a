"""Interpretable quality rules learned from labelled documents.

Rules are learned by sequential covering with reduced-error pruning (Cohen, 1995): grow a conjunction
of thresholds on two thirds of the examples, prune it on the other third, remove the examples it covers,
and repeat. The resulting decision list is applied as a single ``CASE`` expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kindred.llm.examples import sample_labelled_examples
from kindred.llm.text_statistics import MEASURES, with_text_statistics

# Hold out every Nth example for the pruning set.
PRUNE_EVERY = 3


class Condition(NamedTuple):
    """A threshold predicate on one of the ``MEASURES``: ``>`` if ``above`` is true, otherwise ``<=``."""

    measure: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, np.ndarray]) -> np.ndarray:
        return (features[self.measure] > self.threshold) == self.above

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {'>' if self.above else '<='} {self.threshold!r}D"

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


class BaseRules(NamedTuple):
    """Fixed thresholds applied before the learned rules."""

    min_words: int = 50
    max_repeated_percent: int = 50

    def sql(self) -> str:
        """Return a SQL predicate that is true when a document fails the base rules."""
        return f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeated_percent} * n_words"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection ``rules``. A document is kept if it passes ``base`` and matches no rule."""

    rules: tuple[Rule, ...] = ()
    base: BaseRules = BaseRules()

    def sql(self) -> str:
        """Return SQL over the text statistics that yields the first matching rule's description, or null."""
        cases = [
            f"WHEN {' AND '.join(map(Condition.sql, rule))} THEN '{' and '.join(map(str, rule))}'"
            for rule in self.rules
        ]
        return f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS STRING)"


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    base: BaseRules = BaseRules(),
    max_examples: int = 50_000,
    min_precision: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DecisionList:
    """Learn rules that reject documents labelled 0, training on those that pass ``base``.

    Collects the statistics of at most ``max_examples`` labelled documents to the driver. See
    :func:`sample_labelled_examples` for label edge cases. The list is empty if no example is labelled 0.
    """
    examples = with_text_statistics(
        sample_labelled_examples(
            docs, labels, label_col, max_examples, id_col, text_col
        )
    )
    table = (
        examples.filter(f"NOT ({base.sql()})")
        .selectExpr(
            "lot", "label", *(f"{sql} AS {name}" for name, sql in MEASURES.items())
        )
        .toArrow()
        .sort_by("lot")
    )
    features = {name: table[name].to_numpy() for name in MEASURES}
    return DecisionList(
        fit_sequential_covering(
            features, ~table["label"].to_numpy().astype(bool), min_precision
        ),
        base,
    )


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, text_col: str = "text"
) -> DataFrame:
    """Add the text statistics, ``base_failed``, the first matching learned ``rule``, and ``kept``.

    Each row is evaluated on its text alone, without a shuffle. Null text is treated as empty and
    fails the base rules. Texts are never truncated, duplicate rows are preserved, empty input gives
    empty output, and existing columns with the same name as a result column are replaced.
    """
    evaluated = with_text_statistics(docs, text_col).withColumn(
        "base_failed", expr(rules.base.sql())
    )
    evaluated = evaluated.withColumn(
        "rule", expr(f"IF(base_failed, NULL, {rules.sql()})")
    )
    return evaluated.withColumn("kept", expr("NOT base_failed AND rule IS NULL"))


def fit_sequential_covering(
    features: Mapping[str, np.ndarray], is_bad: np.ndarray, min_precision: float
) -> tuple[Rule, ...]:
    """Add rejection rules until the next rule's precision would fall below ``min_precision``."""
    rules = []
    remaining = np.ones(len(is_bad), bool)
    while (remaining & is_bad).any():
        prune_mask = np.zeros(len(is_bad), bool)
        for class_mask in (remaining & is_bad, remaining & ~is_bad):
            prune_mask[np.flatnonzero(class_mask)[1::PRUNE_EVERY]] = True
        unpruned_rule = _grow_rule(features, is_bad, remaining & ~prune_mask)
        if not unpruned_rule:
            break
        covered = remaining & np.logical_and.accumulate(
            [condition.holds(features) for condition in unpruned_rule]
        )
        prune_point = _find_prune_point([is_bad[mask & prune_mask] for mask in covered])
        rejected = covered[prune_point]
        if (
            _smoothed_precision(is_bad[rejected & prune_mask]) <= 0.5
            or _smoothed_precision(is_bad[rejected]) < min_precision
        ):
            break
        rules.append(unpruned_rule[: prune_point + 1])
        remaining &= ~rejected
    return tuple(rules)


def _smoothed_precision(is_bad: np.ndarray) -> float:
    """Return the Laplace-smoothed fraction of bad examples, which shrinks small samples towards 0.5."""
    return (is_bad.sum() + 1) / (len(is_bad) + 2)


def _find_prune_point(is_bad_by_prefix: list[np.ndarray]) -> int:
    """Return the index of the last condition to keep, given the pruning examples each rule prefix rejects.

    Selects the shortest prefix whose precision is within one standard error of the best.
    """
    precisions = np.array([_smoothed_precision(is_bad) for is_bad in is_bad_by_prefix])
    best = precisions.argmax()
    std_error = np.sqrt(
        precisions[best] * (1 - precisions[best]) / (len(is_bad_by_prefix[best]) + 2)
    )
    return int(np.argmax(precisions >= precisions[best] - std_error))


def _grow_rule(
    features: Mapping[str, np.ndarray], is_bad: np.ndarray, covered: np.ndarray
) -> Rule:
    """Greedily add the highest-gain condition until no good example is covered or no split has positive gain."""
    rule = []
    while 0 < is_bad[covered].sum() < covered.sum():
        splits = [
            split
            for name, values in features.items()
            for split in _best_splits(name, values[covered], is_bad[covered])
        ]
        if not splits:
            break
        *_, condition = max(splits)
        rule.append(condition)
        covered = covered & condition.holds(features)
    return tuple(rule)


def _best_splits(
    feature_name: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (FOIL gain, margin, condition). The margin breaks ties."""
    unique_values, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    total_below = np.cumsum(counts)[:-1]
    bad_below = np.cumsum(np.bincount(inverse, is_bad))[:-1]
    splits = []
    for above, n_bad, n_covered in (
        (False, bad_below, total_below),
        (True, is_bad.sum() - bad_below, len(is_bad) - total_below),
    ):
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        if gains.max(initial=0) > 0:
            low, high = unique_values[gains.argmax() :][:2]
            threshold = min((low + high) / 2, np.nextafter(high, low))
            splits.append(
                (
                    gains.max(),
                    (high - low) / values.std(),
                    Condition(feature_name, above, float(threshold)),
                )
            )
    return splits

"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a short latent factor vector. Each pair of terms in a text contributes the dot product
of their vectors, so an insult and a group name can be toxic together even if any number of either alone is not.
The terms of a text are its lower-cased words and their prefixes, which approximate stems.
Discriminative ("telling") and common terms have dedicated parameters; all others are hashed into shared slots.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, pmod

from kindred.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    sigmoid,
    to_list_array,
)
from kindred.llm.examples import sample_labelled_examples
from kindred.llm.rows import with_computed_columns
from kindred.llm.words import split_letter_runs
from kindred.plans.layout import repartition_by_key
from kindred.plans.scratch import ScratchScope, measured

STEM_LENGTHS = (4, 6)
# Among m label-independent terms, the highest likelihood ratio is about m. Selecting terms above m ** SELECTIVITY
# admits rare insults along with a few false positives, which end up with negligible weight after training.
SELECTIVITY = 0.6
# Cap the model size, since it is sent to every task and collected from every shard.
MAX_PARAMETERS = 1 << 17
# Hash slots for terms without dedicated parameters, reduced if needed to stay within MAX_PARAMETERS.
SHARED_HASH_SLOTS = 1 << 13
# Training examples per task. The per-shard models are averaged after each round.
SHARD_EXAMPLES = 4096
STEPS_PER_ROUND = 150
BATCH_SIZE = 128
LEARNING_RATE = 0.05
# Adam's decay rates for the first and second moments (beta1, beta2).
MOMENTUM, SMOOTHING = 0.9, 0.99
# L2 penalties on the weights and factors, relative to the loss summed over all examples.
WEIGHT_PENALTY, FACTOR_PENALTY = 0.03, 2.0
FACTOR_INIT_SCALE = 0.02


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with ``values`` at the given ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transpose(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __pow__(self, exponent: int) -> "SparseMatrix":
        return replace(self, values=self.values**exponent)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim > 1:
            return np.column_stack(
                [self @ column for column in np.ascontiguousarray(dense.T)]
            )
        return np.bincount(
            self.rows, self.values * dense[self.columns], self.shape[0]
        ).astype(float)


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one row of ``parameters`` (weight, then factors) per hash in ``terms`` and per shared slot.

    The first ``n_telling`` terms predict the label on their own and have a feature value of 1 regardless
    of text length. The rest are common terms that can matter through pairwise interactions. Their features
    are L2-normalised as a group, so that the many pairs in a long text do not dominate the score. The
    shared slots, which hold all remaining terms, are normalised as a separate group.
    """

    terms: pd.Index
    n_telling: int
    parameters: np.ndarray
    bias: float

    def slots(
        self, texts: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map terms to slots (rows of ``parameters``) and return the distinct (text index, slot) pairs."""
        dedicated_slots = self.terms.get_indexer(terms)
        shared_slots = len(self.terms) + terms % (
            len(self.parameters) - len(self.terms)
        )
        return _distinct_pairs(
            texts, np.where(dedicated_slots >= 0, dedicated_slots, shared_slots)
        )

    def inputs(self, texts: np.ndarray, slots: np.ndarray, n: int) -> SparseMatrix:
        """Build the feature matrix for ``n`` texts from their distinct (text index, slot) pairs."""
        norm_groups = 3 * texts + (slots >= self.n_telling) + (slots >= len(self.terms))
        values = np.where(
            slots < self.n_telling,
            1.0,
            1 / np.sqrt(np.bincount(norm_groups)[norm_groups]),
        )
        return SparseMatrix(
            texts, slots.astype(np.int64), values, (n, len(self.parameters))
        )

    def logits(self, features: SparseMatrix | np.ndarray) -> np.ndarray:
        """Sum the bias, term weights and pairwise interactions, in time linear in the number of terms."""
        sums = features @ self.parameters
        self_interactions = features**2 @ np.square(self.parameters[:, 1:]).sum(axis=1)
        return (
            self.bias
            + sums[:, 0]
            + (np.square(sums[:, 1:]).sum(axis=1) - self_interactions) / 2
        )

    def gradient(
        self, features: SparseMatrix | np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the gradient of the mean logistic loss with respect to the parameters and the bias."""
        errors = (sigmoid(self.logits(features)) - targets) / len(targets)
        factor_sums = features @ self.parameters
        factor_sums[:, 0] = 1.0
        gradient = features.transpose() @ (errors[:, None] * factor_sums)
        gradient[:, 1:] -= (features.transpose() ** 2 @ errors)[
            :, None
        ] * self.parameters[:, 1:]
        return gradient, errors.sum()

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        features = self.inputs(*self.slots(*hash_terms(texts)), len(texts))
        # Round off floating-point noise, which can depend on a text's position in the batch.
        return {"score": sigmoid(self.logits(features)).round(9)}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_examples: int = 50_000,
    factors: int = 8,
    max_telling_terms: int = 4096,
    max_common_terms: int = 512,
    sweeps: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> FactorizationMachine:
    """Train on the documents of at most ``max_examples`` labelled ids; see :func:`sample_labelled_examples`.

    The examples are never collected to the driver. In each of the ``sweeps`` rounds, shards are trained in
    parallel and their parameters are averaged. ``factors=0`` gives a linear model. With no examples, every
    text scores 0.5.
    """
    n_shared = min(
        SHARED_HASH_SLOTS,
        MAX_PARAMETERS // (1 + factors) - max_telling_terms - max_common_terms,
    )
    if n_shared < 1:
        raise ValueError(f"a model may have at most {MAX_PARAMETERS} parameters")
    with ScratchScope(docs.sparkSession):
        texts = sample_labelled_examples(
            docs, labels, label_col, max_examples, id_col, text_col
        )
        examples = measured(
            with_computed_columns(
                texts, _term_sets, [col("text")], "terms ARRAY<INT>"
            ).drop("text")
        )
        n, n_toxic = examples.selectExpr("count(*)", "count_if(label)").first()
        discriminative_terms, common_terms = _select_terms(
            examples, n, n_toxic, max_telling_terms, max_common_terms
        )

        terms = pd.Index([*discriminative_terms, *common_terms], dtype=np.int32)
        shape = (len(terms) + n_shared, 1 + factors)
        parameters = (
            np.random.default_rng(0).normal(0, FACTOR_INIT_SCALE, shape)
            if n
            else np.zeros(shape)
        )
        model = FactorizationMachine(
            terms,
            len(discriminative_terms),
            parameters,
            math.log((n_toxic + 1) / (n - n_toxic + 1)),
        )
        if n:
            with_slots = with_computed_columns(
                examples,
                partial(_terms_to_slots, model),
                [col("terms")],
                "slots ARRAY<INT>",
            )
            shard = pmod("lot", lit(-(-n // SHARD_EXAMPLES)))
            shards = repartition_by_key(
                measured(with_slots.drop("terms")).withColumn("shard", shard), "shard"
            )
            for round_index in range(sweeps):
                model = _train_round(
                    shards,
                    model,
                    n,
                    LEARNING_RATE * (1 - round_index / sweeps),
                    seed=round_index,
                )
    return model


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability that each text is toxic.

    Rows are scored independently, without a shuffle. Text with no letters, including null or empty text,
    is scored from the model's bias alone. Texts are never truncated, duplicate rows are preserved, empty
    input gives empty output, and an existing ``score`` column is overwritten.
    """
    return with_computed_columns(docs, model, [col(text_col)], "score DOUBLE")


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 31-bit hash of every word and stem."""
    runs = split_letter_runs(texts)
    word_text_indices = offsets_to_row_indices(runs.offsets)
    # Hash each word with its trailing space to distinguish it from a stem with the same letters.
    text_indices = [word_text_indices]
    hashes = [runs.hashes.of(runs.starts, runs.ends + 1)]
    for stem_length in STEM_LENGTHS:
        word_indices = np.flatnonzero(runs.ends - runs.starts >= stem_length)
        text_indices.append(word_text_indices[word_indices])
        hashes.append(
            runs.hashes.of(
                runs.starts[word_indices], runs.starts[word_indices] + stem_length
            )
        )
    return np.concatenate(text_indices), (np.concatenate(hashes) >> 33).astype(np.int32)


def _distinct_pairs(
    texts: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(texts << 32 | values)
    keys = keys[run_offsets(keys)[:-1]]
    return keys >> 32, keys.astype(np.int32)


def _term_sets(texts: pa.Array) -> dict[str, pa.Array]:
    text_indices, terms = _distinct_pairs(*hash_terms(texts))
    return {
        "terms": to_list_array(
            terms, sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        )
    }


def _terms_to_slots(
    model: FactorizationMachine, terms: pa.Array
) -> dict[str, pa.Array]:
    """Map each text's terms to their distinct slots in ``model``."""
    text_indices, slots = model.slots(
        offsets_to_row_indices(sizes_to_offsets(terms.value_lengths().to_numpy())),
        terms.flatten().to_numpy(),
    )
    return {
        "slots": to_list_array(
            slots, sizes_to_offsets(np.bincount(text_indices, minlength=len(terms)))
        )
    }


def _select_terms(
    examples: DataFrame, n: int, n_toxic: int, max_discriminative: int, max_common: int
) -> tuple[list[int], list[int]]:
    """Return the terms associated with the label beyond chance, and the most frequent of the remaining terms."""

    def entropy_sql(toxic: object, total: object) -> str:
        class_counts = (f"double({toxic})", f"double({total} - ({toxic}))")
        return " + ".join(
            f"IF({count} > 0, {count} * ln(({total}) / {count}), 0)"
            for count in class_counts
        )

    # Log-likelihood ratio for dependence between the label and the term.
    entropy_without_term = entropy_sql(f"{n_toxic} - toxic", f"{n} - total")
    llr_sql = f"{entropy_sql(n_toxic, n)} - ({entropy_sql('toxic', 'total')}) - ({entropy_without_term}) AS evidence"
    term_stats = measured(
        examples.selectExpr("label", "explode(terms) AS term")
        .groupBy("term")
        .agg(expr("count(*) AS total"), expr("count_if(label) AS toxic"))
        .where("total > 1")
        .selectExpr("term", "total", llr_sql)
    )
    llr_threshold = SELECTIVITY * math.log(term_stats.count() + 1)

    def collect_top_terms(df: DataFrame, order_col: str, limit: int) -> list[int]:
        return [
            row.term
            for row in df.orderBy(desc(order_col), "term").limit(limit).collect()
        ]

    is_discriminative = col("evidence") > llr_threshold
    return (
        collect_top_terms(
            term_stats.where(is_discriminative), "evidence", max_discriminative
        ),
        collect_top_terms(term_stats.where(~is_discriminative), "total", max_common),
    )


def _train_round(
    shards: DataFrame,
    model: FactorizationMachine,
    n: int,
    learning_rate: float,
    seed: int,
) -> FactorizationMachine:
    def train(shard: pa.Table) -> pa.Table:
        trained = _train_shard(model, shard.sort_by("lot"), n, learning_rate, seed)
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "values": to_list_array(trained, np.array([0, len(trained)])),
            }
        )

    results = (
        shards.groupBy("shard")
        .applyInArrow(train, "shard BIGINT, values ARRAY<DOUBLE>")
        .toArrow()
    )
    values = results.sort_by("shard")["values"].combine_chunks().flatten().to_numpy()
    return _with_parameters(model, values.reshape(len(results), -1).mean(axis=0))


def _train_shard(
    model: FactorizationMachine,
    shard: pa.Table,
    n: int,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Run mini-batch Adam on one shard of the ``n`` total examples. Return the flattened parameters, then the bias."""
    slot_lists = shard["slots"].combine_chunks()
    slots = slot_lists.flatten().to_numpy()
    sizes = slot_lists.value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    targets = shard["label"].to_numpy()

    penalties = (
        np.array([WEIGHT_PENALTY, *[FACTOR_PENALTY] * (model.parameters.shape[1] - 1)])
        / n
    )
    values = np.append(model.parameters, model.bias)
    first_moment = np.zeros_like(values)
    second_moment = np.zeros_like(values)
    rng = np.random.default_rng(seed)
    for step in range(1, STEPS_PER_ROUND + 1):
        batch = rng.integers(len(shard), size=BATCH_SIZE)
        features = model.inputs(
            offsets_to_row_indices(sizes_to_offsets(sizes[batch])),
            slots[concat_ranges(offsets[batch], sizes[batch])],
            len(batch),
        )
        parameter_grad, bias_grad = model.gradient(features, targets[batch])
        gradient = np.append(parameter_grad + penalties * model.parameters, bias_grad)
        first_moment = MOMENTUM * first_moment + (1 - MOMENTUM) * gradient
        second_moment = SMOOTHING * second_moment + (1 - SMOOTHING) * np.square(
            gradient
        )
        direction = (
            first_moment
            / (1 - MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - SMOOTHING**step)) + 1e-8)
        )
        values = values - learning_rate * direction
        model = _with_parameters(model, values)
    return values


def _with_parameters(
    model: FactorizationMachine, values: np.ndarray
) -> FactorizationMachine:
    return replace(
        model,
        parameters=values[:-1].reshape(model.parameters.shape),
        bias=float(values[-1]),
    )

"""Score text quality by comparing compression with dictionaries trained on good and on bad text.

Texts are compressed in windows. If compressed whole, a long text would soon act as its own dictionary,
and the signal would weaken with length.

The dictionaries are trained on every window of every training example. Tasks build one dictionary per shard
of windows, then merge those dictionaries recursively until one remains.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from kindred.llm.arrays import (
    from_bytes,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    sigmoid,
    to_bytes,
    to_list_array,
)
from kindred.llm.examples import sample_labelled_examples
from kindred.llm.rows import with_computed_columns
from kindred.plans.layout import repartition_by_key
from kindred.plans.scratch import ScratchScope, measured

WINDOW_BYTES = 1024
# Target size of the shard of windows from which one task builds a dictionary.
SHARD_BYTES = 1 << 23
COMPRESSION_LEVEL = 3
# One in this many examples is held out of dictionary training to calibrate the score.
CALIBRATE_EVERY = 3
# Length of the dictionary snippets (zstd's k) and of the matches used to select them (zstd's d).
SNIPPET_BYTES, MATCH_BYTES = 64, 6
# The margin of a short text is mostly noise, so it is smoothed with a prior worth this many bytes of typical text.
PRIOR_BYTES = 256
# L2 regularization for calibration, which keeps the coefficients finite on separable examples.
L2_PENALTY = 0.01
MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class CompressionClassifier:
    """Two zstandard dictionaries and the logistic calibration that maps their ``margin`` to a probability."""

    good: bytes
    bad: bytes
    typical_margin: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the bytes saved by the good dictionary relative to the bad one, per byte of text."""
        window_lists = _split_windows(texts)["windows"]
        windows = window_lists.flatten().to_pylist()
        bytes_saved = _compressed_sizes(windows, self.bad) - _compressed_sizes(
            windows, self.good
        )
        totals = np.bincount(
            window_lists.value_parent_indices().to_numpy(), bytes_saved, len(texts)
        )
        return totals / np.maximum(np.diff(to_bytes(texts)[1]), 1)

    def evidence(self, margins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Centre the margins on the typical margin and shrink them towards zero for short texts."""
        return (margins - self.typical_margin) * sizes / (sizes + PRIOR_BYTES)

    def calibrated(
        self, margins: np.ndarray, sizes: np.ndarray, good: np.ndarray
    ) -> "CompressionClassifier":
        """Return a classifier with the same dictionaries, calibrated on these examples."""
        if not len(margins):
            return self
        centred = replace(self, typical_margin=float(np.median(margins)))
        slope, intercept = _fit_logistic_curve(centred.evidence(margins, sizes), good)
        return replace(centred, slope=slope, intercept=intercept)

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        margins = self.margins(texts)
        sizes = np.diff(to_bytes(texts)[1])
        return {
            "margin": margins,
            "score": sigmoid(
                self.slope * self.evidence(margins, sizes) + self.intercept
            ),
        }


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = 12_000,
    dictionary_bytes: int = 1 << 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> CompressionClassifier:
    """Train dictionaries on texts labelled 1 and 0, and calibrate on held-out examples.

    Uses at most ``max_examples`` documents, without truncating their texts or collecting them to the driver; see
    :func:`sample_labelled_examples` for how irregular labels are handled. If one class is missing, every score
    is roughly the fraction of good examples. With no examples at all, every score is 0.5.
    """
    with ScratchScope(docs.sparkSession):
        examples = measured(
            sample_labelled_examples(
                docs, labels, label_col, max_examples, id_col, text_col
            )
        )
        is_calibration = pmod("lot", lit(CALIBRATE_EVERY)) == 0
        train_examples = examples.filter(~is_calibration)
        bytes_by_label = {True: 0, False: 0} | dict(
            train_examples.groupBy("label").agg(F.sum(octet_length("text"))).collect()
        )
        # Use equal sizes so the majority class does not gain an advantage from a larger dictionary.
        size = min(dictionary_bytes, *bytes_by_label.values())
        model = CompressionClassifier(
            *(
                _build_merged_dictionary(
                    train_examples.filter(col("label") == label),
                    bytes_by_label[label],
                    size,
                )
                for label in (True, False)
            )
        )
        scored = score_quality(examples.filter(is_calibration), model)
        calibration_table = (
            scored.selectExpr("lot", "label", "margin", "octet_length(text) AS size")
            .toArrow()
            .sort_by("lot")
        )
    return model.calibrated(
        *(calibration_table[name].to_numpy() for name in ("margin", "size", "label"))
    )


def score_quality(
    docs: DataFrame, model: CompressionClassifier, text_col: str = "text"
) -> DataFrame:
    """Add each text's ``margin`` and its ``score``, the probability that the text is good.

    Rows are scored independently without a shuffle. A null or empty text carries no signal, so it gets margin 0
    and the score of a typical example. Texts are never truncated, duplicates are preserved, and empty input
    gives empty output. Existing columns with the same names as the results are overwritten.
    """
    return with_computed_columns(
        docs, model, [col(text_col)], "margin DOUBLE, score DOUBLE"
    )


def build_dictionary(windows: list[bytes], size: int) -> bytes:
    """Train a ``size``-byte dictionary on ``windows``, falling back to evenly spaced snippets if there are too few."""
    try:
        trained = zstandard.train_dictionary(
            size,
            windows,
            k=SNIPPET_BYTES,
            d=MATCH_BYTES,
            split_point=1.0,
            level=COMPRESSION_LEVEL,
        )
    except zstandard.ZstdError:
        text = b"".join(windows)
        n_snippets = math.ceil(size / SNIPPET_BYTES)
        starts = np.linspace(0, max(0, len(text) - SNIPPET_BYTES), n_snippets).astype(
            int
        )
        return b"".join(text[start : start + SNIPPET_BYTES] for start in starts)[:size]
    return trained.as_bytes()


def _build_merged_dictionary(texts: DataFrame, n_bytes: int, size: int) -> bytes:
    """Build one dictionary from all ``(lot, text)`` rows, whose texts total ``n_bytes``."""

    def build_shard_dictionary(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        return pa.table(
            {
                "lot": shard["lot"][:1],
                "text": [build_dictionary(shard["window"].to_pylist(), size)],
            }
        )

    if not size:
        return b""
    n_shards = math.ceil(n_bytes / max(SHARD_BYTES, 4 * size))
    windows = (
        with_computed_columns(
            texts, _split_windows, [col("text")], "windows ARRAY<BINARY>"
        )
        .selectExpr("lot", "posexplode(windows) AS (place, window)")
        .selectExpr("window", "xxhash64(lot, place) AS lot")
        .withColumn("shard", pmod("lot", lit(n_shards)))
    )
    dictionaries = (
        repartition_by_key(windows, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard_dictionary, "lot BIGINT, text BINARY")
    )
    return (
        _build_merged_dictionary(dictionaries, n_shards * size, size)
        if n_shards > 1
        else bytes(dictionaries.collect()[0].text)
    )


def _fit_logistic_curve(values: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with clipped Newton steps and return its slope and intercept."""
    scale = values.std() or 1.0
    features = np.column_stack([values / scale, np.ones(len(values))])
    weights = np.zeros(2)
    for _ in range(MAX_NEWTON_STEPS):
        scores = sigmoid(features @ weights)
        hessian = features.T * (scores * (1 - scores)) @ features + L2_PENALTY * np.eye(
            2
        )
        step = np.linalg.solve(
            hessian, features.T @ (good - scores) - L2_PENALTY * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0] / scale), float(weights[1])


def _split_windows(texts: pa.Array) -> dict[str, pa.Array]:
    """Split each text into evenly sized windows of at most ``WINDOW_BYTES``."""
    data, offsets = to_bytes(texts)
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW_BYTES)
    text_idx = offsets_to_row_indices(sizes_to_offsets(counts))
    starts = (
        offsets[text_idx]
        + concat_ranges(np.zeros_like(counts), counts)
        * sizes[text_idx]
        // counts[text_idx]
    )
    return {
        "windows": to_list_array(
            from_bytes(data, np.append(starts, len(data))).cast(pa.binary()),
            sizes_to_offsets(counts),
        )
    }


def _compressed_sizes(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
    )
    return np.array(
        [len(compressor.compress(window)) for window in windows], np.float64
    )

"""Toxicity scoring with class-conditional Kneser-Ney language models.

A text's ``log_ratio`` is its per-word log-likelihood under the toxic model minus that under the
non-toxic model. The threshold that best separates the labelled examples maps to a score of 0.5. Scores
depend only on the words of a text. Scoring takes a single pass over the corpus, without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan,
    broadcast,
    col,
    count_if,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.llm.batches import map_texts, sanitize_text
from tillworks.llm.kneser_ney import ClassModels, fit_class_models, word_ids
from tillworks.workspace import columnar_copy, stored

EXAMPLES_PER_CLASS = 50_000

# Above this many labelled IDs, use a shuffle join instead of a broadcast join.
_MAX_BROADCAST_LABELS = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """The toxic and non-toxic language models, with their calibration parameters.

    A log ratio of ``threshold`` scores 0.5, and ``threshold + spread`` scores 0.75. The model is
    bounded in size and is broadcast with the task closure. It can be pickled for later use.
    """

    models: ClassModels
    threshold: float
    spread: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``log_ratio`` for each row.

        Null texts and texts without words score 0, with a null ratio. Long texts are not truncated,
        and identical texts get identical scores. Duplicate rows and rows with null IDs are preserved.
        Empty input returns no rows.
        """
        ratios = docs.select("doc_id", self._log_ratio().alias("log_ratio"))
        return ratios.select(
            "doc_id", self._score(col("log_ratio")).alias("score"), "log_ratio"
        )

    def drop_toxic(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Drop rows whose :meth:`score` is at least ``min_score``, leaving the rest unchanged."""
        return docs.filter(self._score(self._log_ratio()) < min_score)

    def _log_ratio(self) -> Column:
        def compute_log_ratios(texts: pa.Array) -> pa.Array:
            return self.models.mean_log_ratios(word_ids(texts))

        return map_texts(compute_log_ratios, "double", sanitize_text())

    def _score(self, log_ratio: Column) -> Column:
        # Short texts have extreme ratios. Arctan preserves their order where a sigmoid would saturate.
        return zeroifnull(
            0.5 + atan((log_ratio - self.threshold) / self.spread) / math.pi
        )


def fit(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    A class with more than ``examples_per_class`` IDs is downsampled to roughly that size by hashing
    the ID. Null labels and IDs are ignored, and an ID with conflicting labels is treated as toxic. If
    the examples cannot distinguish two classes (e.g. the training set is empty), every text scores 0.
    """
    labelled = docs.select("doc_id", "text").join(
        _sample_labels(labels, examples_per_class), "doc_id"
    )
    words = map_texts(word_ids, "array<int>", sanitize_text()).alias("words")
    with columnar_copy(labelled.select("doc_id", "label", words)) as examples:
        models = fit_class_models(examples)
        log_ratio = map_texts(models.mean_log_ratios, "double", col("words"))
        ratios = examples.select("doc_id", "label", log_ratio.alias("ratio"))
        doc_ratios = (
            ratios.groupBy("doc_id", "label")
            .agg(F.max("ratio").alias("ratio"))
            .dropna()
            .toArrow()
        )
    return ToxicityModel(
        models,
        *_calibrate(doc_ratios["ratio"].to_numpy(), doc_ratios["label"].to_numpy()),
    )


def _sample_labels(labels: DataFrame, examples_per_class: int) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    class_counts = doc_labels.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    class_size = when(col("label") == 0, class_counts[0]).otherwise(class_counts[1])
    is_sampled = pmod(xxhash64("doc_id"), class_size) < examples_per_class
    sample = stored(doc_labels.filter(is_sampled), "labels", compact=True)
    return broadcast(sample) if sample.count() <= _MAX_BROADCAST_LABELS else sample


def _calibrate(ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Find the threshold that minimizes classification errors, then the maximum-likelihood spread.

    The threshold is positive, so a text is never toxic just because it is unlikely under both models.
    """
    unique_ratios, inverse = np.unique(ratios.clip(min=0), return_inverse=True)
    if len(unique_ratios) < 2 or labels.min() == labels.max():
        return math.inf, 1.0
    toxic_counts = np.bincount(inverse, labels)
    non_toxic_counts = np.bincount(inverse, 1 - labels)
    errors = (
        toxic_counts.cumsum() + non_toxic_counts.sum() - non_toxic_counts.cumsum()
    )[:-1]
    best_split = np.lexsort((-np.diff(unique_ratios), errors))[0]
    threshold = (unique_ratios[best_split] + unique_ratios[best_split + 1]) / 2

    def log_likelihood(spread: float) -> float:
        margin = np.arctan((unique_ratios - threshold) / spread) / math.pi
        return toxic_counts @ np.log(0.5 + margin) + non_toxic_counts @ np.log(
            0.5 - margin
        )

    return float(threshold), float(max(np.geomspace(1e-4, 10, 51), key=log_likelihood))

"""Score toxicity using the likelihood ratio between toxic and non-toxic language models.

Scores depend only on `text`, so duplicate rows get the same score. A text that is null or has no
words scores 0. If either class is missing from the training data, every text scores 0.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, expr, xxhash64

from transitlake.llm.arrays import iter_text_chunks
from transitlake.llm.kneser_ney import ClassModels, SmoothingConfig, fit_class_models
from transitlake.llm.selection import prepare_lookup_table, filter_by_text

# Pseudocount added to each text's length so that one unusual word cannot flag a short text.
_NEUTRAL_PRIOR_WORDS = 20

# Calibration uses a finely binned scale that is logarithmic beyond this many nats per word.
_RATIO_SCALE = 0.02
_STEPS_PER_UNIT = 100
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the logistic calibration that maps their ratio to a score."""

    models: ClassModels
    slope: float = 0.0
    intercept: float = -np.inf

    def assess(self, texts: Sequence[str | None]) -> dict[str, np.ndarray]:
        """Return `n_words`, the per-word `log_ratio` and the `score` for each text."""
        log_ratios = self.models.log_ratios(texts)
        per_word_ratio = log_ratios.sums() / (log_ratios.lengths + _NEUTRAL_PRIOR_WORDS)
        log_odds = (
            self.slope * np.arcsinh(per_word_ratio / _RATIO_SCALE) + self.intercept
        )
        score = np.where(log_ratios.lengths > 0, _sigmoid(log_odds), 0.0)
        return {
            "n_words": log_ratios.lengths,
            "log_ratio": per_word_ratio,
            "score": score,
        }


def label_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one example per distinct labelled `text`, so that duplicates do not bias training.

    A text is `toxic` if at least half of its documents' non-null labels are toxic. A label applies
    to every text with its `doc_id`, and duplicate document rows count only once in the vote.
    """
    texts = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    representatives = prepare_lookup_table(
        texts.groupBy("doc_id", "text_hash")
        .count()
        .join(labels.select("doc_id", "toxic").dropna(), "doc_id")
        .groupBy("text_hash")
        .agg(
            expr("min(doc_id) AS doc_id"),
            expr("min_by(count, doc_id) > 1 AS is_repeated"),
            expr("int(avg(toxic) >= 0.5) AS toxic"),
        )
    )
    examples = texts.join(representatives, ["doc_id", "text_hash"])
    unique, duplicates = (
        examples.where(col("is_repeated") == is_repeated).select("text", "toxic")
        for is_repeated in (False, True)
    )
    return (
        unique
        if representatives.where("is_repeated").isEmpty()
        else unique.union(duplicates.distinct())
    )


def fit_toxicity(
    examples: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> ToxicityModel:
    """Fit a model on all rows of `text` and `toxic` (0 or 1), ignoring unlabelled rows."""
    labelled = examples.where("toxic IS NOT NULL").selectExpr(
        "text", "boolean(toxic) AS positive"
    )
    models = fit_class_models(labelled, smoothing)
    uncalibrated = ToxicityModel(models)
    if not models.levels:
        return uncalibrated
    # Log scaling limits the histogram to a few thousand bins, so it is safe to collect.
    scaled_ratio = asinh(col("log_ratio") / _RATIO_SCALE)
    histogram = (
        _score_rows(labelled, uncalibrated, "positive")
        .where("n_words > 0")
        .groupBy(F.round(scaled_ratio * _STEPS_PER_UNIT) / _STEPS_PER_UNIT, "positive")
        .count()
    )
    return ToxicityModel(
        models, *_fit_platt_scaling(*np.array(sorted(histogram.collect()), float).T)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, per-word `log_ratio` and `score` from 0 to 1."""
    return _score_rows(docs, model, "doc_id")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring below `threshold`. Each row is scored on its own text, regardless of ID."""
    return filter_by_text(docs, lambda texts: model.assess(texts)["score"] < threshold)


def _score_rows(df: DataFrame, model: ToxicityModel, carried: str) -> DataFrame:
    schema = df.select(carried).schema.add("n_words", "long")
    schema = schema.add("log_ratio", "double").add("score", "double")
    return df.select(carried, "text").mapInArrow(
        partial(_score_batches, model, carried), schema
    )


def _score_batches(
    model: ToxicityModel, carried: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        yield pa.record_batch(
            {carried: chunk[carried], **model.assess(chunk["text"].to_pylist())}
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_platt_scaling(
    x: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling. Smoothed targets keep the slope finite when the classes are separable."""
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    targets = np.where(
        labels > 0, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features = np.column_stack([x, np.ones_like(x)])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ weights)
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + np.eye(2)
        weights -= np.linalg.solve(
            hessian, features.T @ (counts * (predicted - targets))
        )
    return float(weights[0]), float(weights[1])

"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a binary codeword, and each bit has a binary classifier on hashed character
n-grams. Decoding weights each classifier's loss by its reliability for the candidate language and
picks the nearest codeword (Escalera, Pujol and Radeva, 2010), so it tolerates some bit errors.

Predictions depend only on `text`, which is never truncated. A text that is null or has no letters
is labelled `und` with score 0, as is every text if there was no usable training data.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    get,
    lit,
    pmod,
    xxhash64,
)

from transitlake.llm.arrays import Ragged, iter_text_chunks
from transitlake.llm.words import SEPARATOR, code_points, fold_text, classify_characters

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_EXHAUSTIVE_CODE_LANGUAGES = 6
_CODE_TRIALS = 100
_POSITIONS_PER_BATCH = 16_384

_TEXTS_PER_TRAINER = 2500
_STEPS_PER_LANGUAGE = 40
_WINDOWS_PER_STEP = 256
_WINDOW_CHARACTERS = (8, 256)
_LEARNING_RATE = 0.5

_PREDICTION_SCHEMA = """doc_id bigint, lang_pred string, score double, runner_up string, ambiguous boolean,
    corrected_bits bigint"""


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    `code` (-1 or 1) and `reliability` are indexed by (language, bit), and `weights` by
    (n-gram bucket, bit).
    """

    languages: Sequence[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins to a probability distribution over languages."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        distance = positive_loss @ (self.reliability * (self.code > 0)).T
        distance += negative_loss @ (self.reliability * (self.code < 0)).T
        # Scale by 2: codewords differ in about half of their bits, which halves the distance gap.
        scores = np.exp(-2 * (distance - distance.min(axis=1, keepdims=True)))
        return scores / scores.sum(axis=1, keepdims=True)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for few languages, or else pick the best of several random codes."""
    if num_languages <= _EXHAUSTIVE_CODE_LANGUAGES:
        splits = [(1, *signs) for signs in product((-1, 1), repeat=num_languages - 1)]
        return np.array(splits[:-1] or splits).T
    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.tile(np.resize([1.0, -1.0], num_languages)[:, None], num_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(_CODE_TRIALS))
    return min(
        candidates, key=lambda code: np.triu(code @ code.T + num_bits, 1).max()
    ).astype(int)


def fit_language_model(
    examples: DataFrame, max_examples: int = 20_000, feature_bits: int = 16
) -> LanguageModel:
    """Train a language identifier on `text` and non-null `lang` labels.

    About `max_examples` distinct texts are sampled by hash, with an equal quota for each language.
    Tasks train on disjoint shards of the sample, and their weights are averaged.
    """
    valid_examples = examples.select("lang", "text").where(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    counts_df = valid_examples.groupBy("lang").agg(count_distinct(xxhash64("text")))
    text_counts = dict(counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not text_counts:
        return LanguageModel(
            [UNDETERMINED], build_codewords(1), np.ones((1, 1)), np.zeros((2, 1))
        )

    languages = sorted(text_counts)
    quota = max(max_examples // len(text_counts), 1)
    code = build_codewords(len(languages))
    num_trainers = math.ceil(
        sum(min(count, quota) for count in text_counts.values()) / _TEXTS_PER_TRAINER
    )
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    count = get(lit([text_counts[language] for language in languages]), "label")
    sample = (
        valid_examples.select(label.alias("label"), "text")
        .where(pmod(xxhash64("text"), count) < quota)
        .distinct()
        .withColumn("trainer", pmod(xxhash64("label", "text"), lit(num_trainers)))
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        return _train_classifiers(shard, code, feature_bits)

    shard_models = (
        sample.groupBy("trainer")
        .applyInArrow(train_shard, "weights binary, hits binary")
        .collect()
    )
    shape = len(shard_models), -1, code.shape[1]
    weights, hits = (
        np.frombuffer(b"".join(buffers), np.float32).reshape(shape).mean(axis=0)
        for buffers in zip(*sorted(shard_models))
    )
    return LanguageModel(
        languages, code, hits / hits.sum(axis=1, keepdims=True), weights
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred`, `score` (0 to 1) and `runner_up`.

    A prediction is `ambiguous` if its score exceeds the runner-up's by less than `min_lead`.
    `corrected_bits` counts the classifiers that disagreed with the chosen codeword.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        partial(_predict_batches, model, min_lead), _PREDICTION_SCHEMA
    )


def _predict_batches(
    model: LanguageModel, min_lead: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    languages = pa.array([*model.languages, None], pa.string())
    for chunk in iter_text_chunks(batches):
        ngrams = _hash_ngrams(
            chunk["text"].to_pylist(), len(model.weights).bit_length() - 1
        )
        margins = _compute_margins(ngrams, model.weights)
        probs = np.pad(model.decode(margins), ((0, 0), (0, 1)))
        top_two = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        (best, second), (score, second_score) = (
            top_two.T,
            np.take_along_axis(probs, top_two, 1).T,
        )
        has_letter = pc.match_substring_regex(chunk["text"], _LETTER).fill_null(False)
        is_identified = pc.and_(
            has_letter, pc.not_equal(languages.take(best), UNDETERMINED)
        )
        corrected_bits = (margins * model.code[best] < 0).sum(axis=1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": pc.if_else(
                    is_identified, languages.take(best), UNDETERMINED
                ),
                "score": pc.if_else(is_identified, score, 0.0),
                "runner_up": pc.if_else(is_identified, languages.take(second), None),
                "ambiguous": pc.if_else(
                    is_identified, score - second_score < min_lead, True
                ),
                "corrected_bits": pc.if_else(is_identified, corrected_bits, None),
            }
        )


def _hash_ngrams(texts: Sequence[str | None], feature_bits: int) -> Ragged:
    """Hash each text's character n-grams into buckets. Separator runs collapse to one space."""
    characters = code_points([f" {fold_text(text)} " for text in texts])
    is_letter = classify_characters(characters.values, "LM") != SEPARATOR
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[characters.offsets[:-1]] = True
    char_codes = np.where(is_letter, characters.values, ord(" "))
    normalized = Ragged(char_codes, characters.offsets).where(keep_mask)

    buckets = np.empty((len(normalized.values), _MAX_NGRAM_LENGTH), np.int32)
    prefix_hashes = np.zeros(len(normalized.values), np.uint32)
    for n in range(_MAX_NGRAM_LENGTH):
        hashes = (prefix_hashes + normalized.values) * np.uint32(0x9E3779B1)
        buckets[:, n] = hashes >> (32 - feature_bits)
        prefix_hashes = np.roll(hashes ^ hashes >> 15, 1)
        prefix_hashes[normalized.offsets[:-1]] = 0
    return Ragged(buckets.ravel(), normalized.offsets * _MAX_NGRAM_LENGTH)


def _compute_margins(ngrams: Ragged, weights: np.ndarray) -> np.ndarray:
    """Compute each classifier's margin per text, scaled to grow with the square root of length."""
    sums = np.zeros((len(ngrams), weights.shape[1]))
    ones = np.ones(_POSITIONS_PER_BATCH, weights.dtype)
    for row in range(len(ngrams)):
        buckets = ngrams[row]
        for start in range(0, len(buckets), _POSITIONS_PER_BATCH):
            batch_weights = weights.take(
                buckets[start : start + _POSITIONS_PER_BATCH], axis=0
            )
            sums[row] += ones[: len(batch_weights)] @ batch_weights
    return sums / np.sqrt(ngrams.lengths)[:, None]


def _train_classifiers(
    shard: pa.Table, code: np.ndarray, feature_bits: int
) -> pa.Table:
    """Fit one logistic regression per bit with AdaGrad, on randomly sampled text windows.

    Each window is evaluated before it is trained on (progressive validation). `hits` counts correct
    predictions per language and bit in the second half of training.
    """
    shard = shard.sort_by([("label", "ascending"), ("text", "ascending")])
    texts = shard["text"].to_pylist()
    labels = shard["label"].to_numpy()
    lengths = np.array([len(text) for text in texts])
    rng = np.random.default_rng(0)
    num_steps = _STEPS_PER_LANGUAGE * len(code)
    weights = np.zeros((1 << feature_bits, code.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 0.01)
    hits = np.ones(code.shape, np.float32)
    for step in range(num_steps):
        sample_idx = rng.integers(len(texts), size=_WINDOWS_PER_STEP)
        widths = np.exp(
            rng.uniform(*np.log(_WINDOW_CHARACTERS), len(sample_idx))
        ).astype(int)
        starts = rng.integers(np.maximum(lengths[sample_idx] - widths, 0) + 1)
        windows = [
            texts[row][start : start + width]
            for row, start, width in zip(sample_idx, starts, widths)
        ]
        ngrams, targets = _hash_ngrams(windows, feature_bits), code[labels[sample_idx]]
        margins = _compute_margins(ngrams, weights)
        if 2 * step >= num_steps:
            np.add.at(hits, labels[sample_idx], margins * targets > 0)
        errors = (np.tanh(margins / 2) - targets) / 2 / np.sqrt(ngrams.lengths)[:, None]
        active_buckets, bucket_idx = np.unique(ngrams.values, return_inverse=True)
        bit_gradients = [
            np.bincount(bucket_idx, np.repeat(error, ngrams.lengths))
            for error in errors.T
        ]
        gradient = np.column_stack(bit_gradients)
        squared_grad_sum[active_buckets] += gradient**2
        weights[active_buckets] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[active_buckets])
        )
    return pa.table({"weights": [weights.tobytes()], "hits": [hits.tobytes()]})

"""A pair of Kneser-Ney word bigram models, one per class, that back off to shared counts.

    P(word | previous) -> P(word) -> P(long stem) -> P(short stem) -> shared counts

Bigrams are counted once per text, so that no single text can make one frequent. Words use
continuation counts (the number of distinct preceding words), which duplicated passages cannot
inflate. Each level subtracts an absolute discount from a class's count and passes the discounted
mass to the next level. The lower-order estimate is distributed in proportion to the backoff mass
pooled across both classes.

A term that is too rare, or too evenly distributed, to discriminate between the classes backs off
with its entire count. Its share is then the same in both models and cancels in the likelihood
ratio. As a result, all training text is counted, but only discriminative terms need to be stored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    log,
    when,
)

from transitlake.llm.arrays import (
    KeyIndex,
    Ragged,
    mix64,
    find_run_offsets,
    iter_text_chunks,
)
from transitlake.llm.words import Words
from transitlake.sources.storage import checkpoint

CLASSES = ("negative", "positive")
_CONTEXT_COUNT_COLUMNS = ("negative_leads", "positive_leads")

_ID_BITS = 32
_ID_MASK = (1 << _ID_BITS) - 1
_BOS_ID = 0

# Each bigram tracks its preceding words in a bitmap. Too few set bits indicate that the bigram
# only recurs as part of a duplicated passage.
_CONTEXT_BITS = 16
_MIN_CONTEXTS = 8

_BIGRAM_SCHEMA = "bigram bigint, negative bigint, positive bigint, settings bigint"


@dataclass(frozen=True)
class SmoothingConfig:
    """Discounting and feature selection settings.

    A term is discriminative if a G-test with threshold `min_evidence` finds it more than
    `min_ratio` times as frequent in one class as in the other. To bound the model size, each level
    stores the top `max_expressions` terms by G statistic; the rest back off like rare terms.
    """

    discount: float = 0.75
    stem_letters: Sequence[int] = (6, 4)
    min_ratio: float = 2.0
    min_evidence: float = 12.0
    max_expressions: int = 200_000


@dataclass(frozen=True)
class _BackoffLevel:
    """One level: per stored key and class, likelihood = `own` + `backoff` * lower-order value."""

    keys: KeyIndex
    own: np.ndarray
    backoff: np.ndarray

    def interpolate(self, keys: np.ndarray, likelihoods: np.ndarray) -> None:
        found, idx = self.keys.find(keys)
        likelihoods[found] = self.own[idx] + self.backoff[idx] * likelihoods[found]


@dataclass(frozen=True)
class ClassModels:
    """The models for both classes, with `levels` ordered from the shortest stem to bigrams."""

    stem_letters: Sequence[int]
    base: np.ndarray
    levels: Sequence[_BackoffLevel]

    def likelihoods(self, texts: Sequence[str | None]) -> Ragged:
        """Return P(word | previous word) divided by the word's pooled count, per word and class."""
        words = Words.alphanumeric(texts)
        ids = _hash_word_ids(words)
        previous_ids = _get_previous_ids(ids)
        stem_ids = [
            _hash_word_ids(words, length).values
            for length in reversed(self.stem_letters)
        ]
        keys = [
            *stem_ids,
            ids.values,
            previous_ids,
            previous_ids << _ID_BITS | ids.values,
        ]
        likelihoods = np.tile(self.base, (len(previous_ids), 1))
        for level, level_keys in zip(self.levels, keys):
            level.interpolate(level_keys, likelihoods)
        return Ragged(likelihoods, ids.offsets)

    def log_ratios(self, texts: Sequence[str | None]) -> Ragged:
        """Return each word's log-likelihood ratio of the positive class to the negative class."""
        likelihoods = self.likelihoods(texts)
        return Ragged(
            np.log(likelihoods.values[:, 1] / likelihoods.values[:, 0]),
            likelihoods.offsets,
        )


def fit_class_models(
    examples: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> ClassModels:
    """Fit on `text` and the boolean label `positive`. If a class has no words, the models agree."""
    words, bigrams = _count(examples, smoothing.stem_letters)
    sum_exprs = [
        f"coalesce(sum({name}), 0)" for name in CLASSES + _CONTEXT_COUNT_COLUMNS
    ]
    type_totals, token_totals = np.array(
        words.selectExpr(*sum_exprs).first(), float
    ).reshape(2, 2)
    if not type_totals.all():
        return ClassModels((), np.ones(2), ())

    levels, remaining_mass = [], type_totals.copy()
    for keys, counts in _select_words_and_stems(words, type_totals, smoothing):
        discounted = np.maximum(counts - smoothing.discount, 0)
        pooled = counts.sum(axis=1, keepdims=True)
        backoff_mass = pooled - discounted.sum(axis=1, keepdims=True)
        levels.insert(
            0,
            _BackoffLevel(
                KeyIndex(keys), discounted / type_totals / pooled, backoff_mass / pooled
            ),
        )
        remaining_mass -= discounted.sum(axis=0)
    levels += _build_bigram_levels(
        _select_discriminative_keys(bigrams, token_totals, smoothing),
        words,
        smoothing.discount,
    )
    return ClassModels(
        tuple(smoothing.stem_letters),
        remaining_mass / type_totals / remaining_mass.sum(),
        levels,
    )


def _count(
    examples: DataFrame, stem_letters: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return words with stems, continuation and context counts, and bigrams in diverse contexts."""
    bigrams = (
        examples.mapInArrow(_count_bigrams, _BIGRAM_SCHEMA)
        .groupBy("bigram")
        .agg(*_sum_columns(CLASSES), bit_or("settings").alias("settings"))
    )
    stacked_counts = bigrams.selectExpr(f"""stack(2,
            true, bigram & {_ID_MASK}, least(negative, 1), least(positive, 1),
            IF(bit_count(settings) >= {_MIN_CONTEXTS}, false, NULL), bigram, negative, positive
        ) AS (is_word, key, negative, positive)""").where("is_word IS NOT NULL")
    stem_columns = [f"stem_{length}" for length in stem_letters]
    schema = ", ".join(
        f"{name} bigint" for name in ["key", *_CONTEXT_COUNT_COLUMNS, *stem_columns]
    )
    vocabulary = examples.mapInArrow(partial(_emit_word_records, stem_letters), schema)
    counts = checkpoint(
        stacked_counts.unionByName(
            vocabulary.withColumn("is_word", lit(True)), allowMissingColumns=True
        )
        .groupBy("is_word", "key")
        .agg(
            *_sum_columns(CLASSES + _CONTEXT_COUNT_COLUMNS),
            *[F.min(name).alias(name) for name in stem_columns],
        )
    )
    return counts.where("is_word").fillna(0), counts.where("NOT is_word")


def _select_words_and_stems(
    words: DataFrame, totals: np.ndarray, smoothing: SmoothingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted discriminative keys and per-class counts for words, then each stem length."""
    stem_columns, counts = [
        f"stem_{length}" for length in smoothing.stem_letters
    ], words
    while True:
        selected = (
            _select_discriminative_keys(counts, totals, smoothing)
            .toArrow()
            .sort_by("key")
        )
        yield selected["key"].to_numpy(), _to_matrix(selected, CLASSES)
        if not stem_columns:
            return
        selected_keys = words.sparkSession.createDataFrame(
            selected.select(["key"]), "key bigint"
        )
        discounts = broadcast(
            selected_keys.withColumn("discount", lit(smoothing.discount))
        )
        stem_column, *stem_columns = stem_columns
        counts = (
            counts.join(discounts, "key", "left")
            .withColumns({name: least(name, "discount") for name in CLASSES})
            .groupBy(col(stem_column).alias("key"))
            .agg(
                *_sum_columns(CLASSES),
                *[F.min(name).alias(name) for name in stem_columns],
            )
        )


def _select_discriminative_keys(
    counts: DataFrame, totals: np.ndarray, smoothing: SmoothingConfig
) -> DataFrame:
    negative, positive = map(col, CLASSES)
    odds = float(totals[1] / totals[0])
    g_statistic = greatest(
        _one_sided_g_statistic(positive, negative, odds * smoothing.min_ratio),
        _one_sided_g_statistic(negative, positive, smoothing.min_ratio / odds),
    )
    return (
        counts.select("key", *CLASSES, g_statistic.alias("evidence"))
        .where(col("evidence") >= smoothing.min_evidence)
        .orderBy(desc("evidence"), "key")
        .limit(smoothing.max_expressions)
    )


def _one_sided_g_statistic(count: Column, other_count: Column, odds: float) -> Column:
    """Return the G statistic for `count` > `odds` * `other_count`, or null if that is false."""
    expected_other = (count + other_count) / (1 + odds)
    terms = [
        when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)
        for observed, expected in (
            (count, expected_other * odds),
            (other_count, expected_other),
        )
    ]
    return when(count > other_count * odds, sum(terms))


def _build_bigram_levels(
    bigrams: DataFrame, words: DataFrame, discount: float
) -> list[_BackoffLevel]:
    """Build two levels: backoff weights per previous word, and discounted bigram probabilities."""
    bigram_words = bigrams.selectExpr(
        "key AS bigram",
        *[f"{name} AS {name}_count" for name in CLASSES],
        f"posexplode(array(shiftrightunsigned(key, {_ID_BITS}), key & {_ID_MASK})) AS (place, key)",
    )
    joined = words.join(broadcast(bigram_words), "key").toArrow()
    joined = joined.sort_by([("place", "ascending"), ("bigram", "ascending")])
    first_words = joined.slice(0, len(joined) // 2)
    second_words = joined.slice(len(joined) // 2)

    counts = _to_matrix(first_words, [f"{name}_count" for name in CLASSES])
    context_counts = _to_matrix(first_words, _CONTEXT_COUNT_COLUMNS)
    bigram_probs = np.maximum(counts - discount, 0) / np.maximum(context_counts, 1)
    previous_ids, context_idx = np.unique(
        first_words["key"].to_numpy(), return_inverse=True
    )
    backoff = np.ones((len(previous_ids), len(CLASSES)))
    np.subtract.at(backoff, context_idx, bigram_probs)
    pooled = _to_matrix(second_words, CLASSES).sum(axis=1, keepdims=True)
    return [
        _BackoffLevel(KeyIndex(previous_ids), np.zeros_like(backoff), backoff),
        _BackoffLevel(
            KeyIndex(first_words["bigram"].to_numpy()),
            bigram_probs / pooled,
            np.ones_like(bigram_probs),
        ),
    ]


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        ids = _hash_word_ids(Words.alphanumeric(chunk["text"].to_pylist()))
        previous_ids = _get_previous_ids(ids)
        bigrams = previous_ids << _ID_BITS | ids.values
        context_bits = (
            1 << _get_previous_ids(Ragged(previous_ids, ids.offsets)) % _CONTEXT_BITS
        )
        order = np.argsort(bigrams, kind="stable")
        order = order[find_run_offsets(bigrams[order], ids.rows[order])[:-1]]
        run_offsets = find_run_offsets(bigrams[order])
        positive_counts = Ragged(
            _get_word_labels(chunk, ids)[order], run_offsets
        ).sums()
        yield pa.record_batch(
            {
                "bigram": bigrams[order[run_offsets[:-1]]],
                "negative": np.diff(run_offsets) - positive_counts,
                "positive": positive_counts,
                "settings": np.bitwise_or.reduceat(
                    context_bits[order], run_offsets[:-1]
                ),
            }
        )


def _emit_word_records(
    stem_letters: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word and the BOS token with its stems and per-class bigram context counts."""
    for chunk in iter_text_chunks(batches):
        words = Words.alphanumeric(chunk["text"].to_pylist())
        ids = _hash_word_ids(words)
        keys, first_idx, vocab_idx = np.unique(
            np.append(ids.values, _BOS_ID), return_index=True, return_inverse=True
        )
        # BOS has the smallest key (0), so its vocabulary index equals its key.
        context_idx = _get_previous_ids(Ragged(vocab_idx[:-1], ids.offsets))
        context_counts = np.bincount(
            2 * context_idx + _get_word_labels(chunk, ids), minlength=2 * len(keys)
        )
        stem_ids = {
            f"stem_{n}": np.append(_hash_word_ids(words, n).values, _BOS_ID)[first_idx]
            for n in stem_letters
        }
        yield pa.record_batch(
            {
                "key": keys,
                **dict(zip(_CONTEXT_COUNT_COLUMNS, context_counts.reshape(-1, 2).T)),
                **stem_ids,
            }
        )


def _get_word_labels(chunk: pa.RecordBatch, ids: Ragged) -> np.ndarray:
    """Return a label per word: 1 if its text is positive, otherwise 0."""
    return np.repeat(chunk["positive"].cast(pa.int64()).to_numpy(), ids.lengths)


def _hash_word_ids(words: Words, stem_length: int | None = None) -> Ragged:
    """Hash words to 32-bit IDs, so that two can be packed into one bigram key."""
    hashes = words.hashes(stem_length)
    return Ragged(mix64(hashes.values) & _ID_MASK, hashes.offsets)


def _get_previous_ids(ids: Ragged) -> np.ndarray:
    """Return the preceding ID at each position, or `_BOS_ID` at the start of a text."""
    shifted = np.concatenate([[_BOS_ID], ids.values])
    shifted[ids.offsets] = _BOS_ID
    return shifted[:-1]


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _to_matrix(table: pa.Table, names: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in names]).astype(float)

"""Detect training documents contaminated with benchmark test items.

Items are split into segments and indexed with BM25. Documents are split into overlapping passages,
so each segment of a copied item is fully contained in one. Each passage is a query that retrieves
all segments meeting the score threshold. BM25 ignores word order, so each hit is then verified by
counting the question and answer words covered by 4-grams that also occur near the passage.

Matching ignores case, Unicode form, punctuation and layout. Null or empty text is treated as clean.
Items that are null or too short to rule out chance matches are skipped, and duplicate items count
once. Only the `doc_id` and `text` document columns are read.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    lit,
    nullif,
    pmod,
    regexp_extract,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from transitlake.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    iter_text_chunks,
)
from transitlake.llm.bm25 import BlockMaxIndex, build_bm25_postings
from transitlake.llm.selection import filter_by_text, exclude_ids
from transitlake.llm.words import Words
from transitlake.operators.joins import join_lookup
from transitlake.sources.storage import checkpoint

_NGRAM_SIZE = 4

# In priority order, the answer follows a label, follows the last "?", or is the last sentence.
_QUESTION_END_PATTERNS = (r"\b(?:[Aa]nswer|A):", r"\?", r"[.!\n]")

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "word_no": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds and index settings for leak detection.

    A passage must reach `min_score` relative to a segment's BM25 self-score. The overlap must then
    cover `min_question` of the question or `min_item` of the whole item, and at least `min_words`.
    Each index holds about `index_words` words; larger benchmarks need one corpus scan per index.
    """

    min_score: float = 0.4
    min_question: float = 0.8
    min_item: float = 0.5
    min_words: int = 8
    segment_words: int = 64
    index_words: int = 1_000_000


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A BM25 index with its entry-to-item mapping (`item`), item ids and hashed item words."""

    index: BlockMaxIndex
    item: np.ndarray
    ids: list[int | None]
    questions: Ragged
    answers: Ragged


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text`, returning `item_id`, `question` and `answer`."""
    candidates = [
        nullif(
            regexp_extract("text", rf"(?s)^(.*{end})\s*[\p{{L}}\p{{N}}]", 1), lit("")
        )
        for end in _QUESTION_END_PATTERNS
    ]
    with_question = benchmark.select(
        "item_id", "text", coalesce(*candidates, "text").alias("question")
    )
    return with_question.selectExpr(
        "item_id", "question", "substr(text, length(question) + 1) AS answer"
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per `docs` row and leaked item (`item_id`, `question`, `answer`).

    Each row has the best passage's start offset (`word_no`) and `score`, plus the
    `question_overlap` and `answer_overlap` ratios. A ratio is null if that part has no words.
    """
    leak_dfs = [_search_index(docs, index, rule) for index in _index_items(items, rule)]
    return reduce(DataFrame.union, leak_dfs)


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, leaked `item_ids` and match metrics.

    Results are aggregated across rows with the same `doc_id`.
    """
    metric_cols = ["score", "question_overlap", "answer_overlap"]
    leaks = (
        find_leaks(docs, items, rule)
        .groupBy("doc_id")
        .agg(
            collect_set("item_id").alias("item_ids"),
            *[F.max(x).alias(x) for x in metric_cols],
        )
    )
    return join_lookup(docs.select("doc_id"), leaks, ["doc_id"], "left").selectExpr(
        "doc_id",
        "item_ids IS NOT NULL AS contaminated",
        *[f"coalesce({name}, 0) AS {name}" for name in metric_cols],
        "coalesce(sort_array(item_ids), array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows whose own text contains a leaked item, preserving all columns.

    Each task holds one index. The first index filters rows within their partitions, so a benchmark
    that fits in it needs no shuffle. Matches from additional indexes are removed with one join.
    """
    indexes = _index_items(items, rule)
    row_key = xxhash64("doc_id", "text")
    is_clean = partial(_is_clean, next(indexes), rule)
    keyed_docs = docs.select(row_key.alias("doc_id"), "text")
    if leak_dfs := [_search_index(keyed_docs, index, rule) for index in indexes]:
        docs = exclude_ids(docs, reduce(DataFrame.union, leak_dfs), row_key)
    return filter_by_text(docs, is_clean)


def _index_items(items: DataFrame, rule: LeakRule) -> Iterator[_BenchmarkIndex]:
    """Yield size-bounded index shards covering all items, using global term statistics."""
    hashed_items = checkpoint(
        items.selectExpr("bigint(item_id)", "question", "answer")
        .mapInArrow(
            _hash_items, "item_id bigint, question array<bigint>, answer array<bigint>"
        )
        .where(size("question") + size("answer") >= rule.min_words)
        .distinct()
        .withColumn("key", xxhash64("item_id", size("question"), "question", "answer"))
    )
    # With a long answer, a question-only leak would score too low, so also index the question alone.
    should_index_question = (
        f"size(question) >= {rule.min_words} AND 2 * size(answer) > size(question)"
    )
    segments = (
        hashed_items.selectExpr(
            "key",
            f"""posexplode(array(concat(question, answer), IF({should_index_question}, question, NULL)))
                AS (span_no, span)""",
        )
        .withColumn("cuts", ceil(size("span") / rule.segment_words))
        .selectExpr(
            "key",
            "span_no",
            """posexplode(transform(sequence(0, cuts - 1), n -> slice(
                span, int(n * size(span) div cuts) + 1, int(ceil(size(span) / cuts))
            ))) AS (segment_no, terms)""",
        )
    )
    key_cols = ["key", "span_no", "segment_no"]
    postings = checkpoint(build_bm25_postings(segments, key_cols))
    total_words = hashed_items.selectExpr(
        "coalesce(sum(size(question) + size(answer)), 0)"
    ).first()[0]
    num_shards = total_words // rule.index_words + 1
    for shard in range(num_shards):
        in_shard = pmod("key", lit(num_shards)) == shard
        shard_items = hashed_items.where(in_shard).toArrow().sort_by("key")
        shard_postings = (
            postings.where(in_shard)
            .toArrow()
            .sort_by([(x, "ascending") for x in key_cols])
        )
        keys = [shard_postings[name].to_numpy() for name in key_cols]
        entries = Ragged(keys[0], find_run_offsets(*keys))
        yield _BenchmarkIndex(
            BlockMaxIndex(
                shard_postings["term"].to_numpy(),
                entries.rows,
                shard_postings["weight"].to_numpy(),
            ),
            np.searchsorted(
                shard_items["key"].to_numpy(), entries.values[entries.offsets[:-1]]
            ),
            shard_items["item_id"].to_pylist(),
            Ragged.from_arrow(shard_items["question"]),
            Ragged.from_arrow(shard_items["answer"]),
        )


def _hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(iter_text_chunks(batches, "question"), "answer"):
        hashed_cols = {
            name: Words.alphanumeric(chunk[name].to_pylist()).hashes().to_arrow()
            for name in ("question", "answer")
        }
        yield pa.record_batch({"item_id": chunk["item_id"], **hashed_cols})


def _search_index(docs: DataFrame, items: _BenchmarkIndex, rule: LeakRule) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text")
    return checkpoint(
        texts.mapInArrow(
            partial(_find_leaks_in_batches, items, rule),
            from_arrow_schema(_LEAK_SCHEMA),
        )
    )


def _find_leaks_in_batches(
    items: _BenchmarkIndex, rule: LeakRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        doc_ids, texts = chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()
        leaks = [
            (doc_ids[row], *leak)
            for row, *leak in _find_leaks_in_texts(items, rule, texts)
        ]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_LEAK_SCHEMA.names, leak)) for leak in leaks], _LEAK_SCHEMA
        )


def _is_clean(
    items: _BenchmarkIndex, rule: LeakRule, texts: Sequence[str | None]
) -> np.ndarray:
    is_clean = np.ones(len(texts), bool)
    is_clean[[row for row, *_ in _find_leaks_in_texts(items, rule, texts)]] = False
    return is_clean


def _find_leaks_in_texts(
    items: _BenchmarkIndex, rule: LeakRule, texts: Sequence[str | None]
) -> Iterator[tuple]:
    """Yield verified leaks, keyed by position in `texts` instead of `doc_id`."""
    stride = rule.segment_words
    words = Words.alphanumeric(texts).hashes()
    passage_counts = np.maximum((words.lengths - 1) // stride, 1)
    row = np.repeat(np.arange(len(words)), passage_counts)
    start = concat_ranges(0, passage_counts) * stride
    lengths = np.minimum(words.lengths[row] - start, 2 * stride)
    terms = items.index.known_terms(words).values[
        concat_ranges(words.offsets[row] + start, lengths)
    ]
    hits = items.index.search(
        Ragged(terms, lengths_to_offsets(lengths)), rule.min_score
    )

    row = row[hits.query]
    item = items.item[hits.entry]
    ranked_hits = np.lexsort((hits.query, -hits.score, item, row))
    for group_start, group_end in pairwise(
        find_run_offsets(row[ranked_hits], item[ranked_hits])
    ):
        for hit in ranked_hits[group_start:group_end]:
            question = items.questions[item[hit]]
            answer = items.answers[item[hit]]
            word_no = start[hits.query[hit]]
            margin = len(question) + len(answer)
            context = words[row[hit]][
                max(word_no - margin, 0) : word_no + 2 * stride + margin
            ]
            if overlaps := _verify_leak(question, answer, context, rule):
                yield row[hit], items.ids[item[hit]], word_no, hits.score[
                    hit
                ], *overlaps
                break


def _verify_leak(
    question: np.ndarray, answer: np.ndarray, text: np.ndarray, rule: LeakRule
) -> list[float | None] | None:
    """Return the question and answer overlap ratios, or None if they do not qualify as a leak."""
    question_matches = _count_words_in_shared_ngrams(question, text)
    answer_matches = _count_words_in_shared_ngrams(answer, text)
    has_question = question_matches >= max(
        rule.min_question * len(question), rule.min_words
    )
    item_words = len(question) + len(answer)
    has_item = question_matches + answer_matches >= max(
        rule.min_item * item_words, rule.min_words
    )
    if not (has_question or has_item):
        return None
    parts = ((question_matches, question), (answer_matches, answer))
    return [matches / len(part) if len(part) else None for matches, part in parts]


def _count_words_in_shared_ngrams(part: np.ndarray, text: np.ndarray) -> int:
    n = min(_NGRAM_SIZE, len(part))
    part_ngrams, text_ngrams = (
        zip(*(words[i:].tolist() for i in range(n))) for words in (part, text)
    )
    text_ngram_set = set(text_ngrams)
    return len(
        {
            i + offset
            for i, ngram in enumerate(part_ngrams)
            if ngram in text_ngram_set
            for offset in range(n)
        }
    )

"""Tests for block-max WAND against exhaustive scoring and for synthetic benchmark decontamination."""

import math
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    make_vocabulary,
)
from tests.support.frames import make_df, get_physical_plan, values
from transitlake.llm.arrays import Ragged, lengths_to_offsets
from transitlake.llm.bm25 import SCORE_SCALE, BlockMaxIndex, build_bm25_postings
from transitlake.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_items,
)

WORDS = make_vocabulary(4000)
ITEM_SCHEMA = "item_id long, question string, answer string"
ITEM_WORD_COUNTS = [(20, 1), (15, 60), (300, 12), (12, 0), *[(30, 8)] * 30]
ITEMS = [
    (
        item_id,
        generate_text(Random(item_id), WORDS, question_len),
        generate_text(Random(-item_id - 100), WORDS, answer_len),
    )
    for item_id, (question_len, answer_len) in enumerate(ITEM_WORD_COUNTS)
]


@pytest.mark.parametrize("min_score", [0.05, 0.3, 0.6, 1.0])
def test_retrieval_matches_exhaustive_scoring(min_score):
    rng = np.random.default_rng(0)
    weights = np.zeros((400, 300), np.int64)
    for entry_weights in weights:
        terms = np.unique(rng.zipf(1.3, rng.integers(1, 25)) % 300)
        entry_weights[terms] = np.ceil(rng.dirichlet(np.ones(len(terms))) * SCORE_SCALE)
    entries, terms = np.nonzero(weights)
    index = BlockMaxIndex(terms, entries, weights[entries, terms])
    offsets = lengths_to_offsets(rng.integers(0, 60, 200))
    queries = Ragged(rng.zipf(1.2, offsets[-1]) % 330, offsets)

    hits = index.search(index.known_terms(queries), min_score)
    scores = np.array(
        [weights @ np.isin(range(300), queries[i]) for i in range(len(queries))]
    )
    expected = np.argwhere(scores >= round(min_score * SCORE_SCALE)).tolist()
    assert expected and sorted(map(list, zip(hits.query, hits.entry))) == expected
    assert hits.score == pytest.approx(
        np.minimum(scores[hits.query, hits.entry] / SCORE_SCALE, 1)
    )


def test_posting_weights_are_normalized_bm25_scores(spark):
    entries = make_df(
        spark, "n int, terms array<long>", [(0, [1, 1, 2]), (1, [2]), (2, [2, 3])]
    )
    saturation = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare_score = math.log(1 + 2.5 / 1.5) * 2 * 2.2 / (2 + saturation)
    common_score = math.log(1 + 0.5 / 3.5) * 2.2 / (1 + saturation)
    weights = dict(
        values(build_bm25_postings(entries, ["n"]).where("n = 0"), "term", "weight")
    )
    assert weights[1] / SCORE_SCALE == pytest.approx(
        rare_score / (rare_score + common_score)
    )


@pytest.mark.parametrize("index_words", [1_000_000, 600])
def test_finds_leaks_at_any_offset_without_false_positives(spark, index_words):
    rng = Random("unlike any item")
    expected_leaks = []
    texts = []
    for offset in [*range(0, 140, 3), 120_000]:
        item_id, question, answer = ITEMS[offset % 5]
        expected_leaks.append((len(texts), item_id))
        leaked_text = f"Q: {question.upper().replace(' ', ', ')}?\nAnswer: {answer}"
        texts.append(
            f"{generate_text(rng, WORDS, offset)} {leaked_text} {generate_text(rng, WORDS, offset % 40)}"
        )
    words = ITEMS[5][1].split()
    texts += [
        " ".join(sorted(words)),
        " ".join(words[:9]),
        ITEMS[0][2],
        *EDGE_CASE_TEXTS,
    ]
    texts += [generate_text(rng, WORDS, 400) for _ in range(50)]
    items = make_df(
        spark, ITEM_SCHEMA, [*ITEMS, ITEMS[0], (90, None, None), (91, "one", None)]
    )
    leaks = find_leaks(
        documents(spark, texts), items, LeakRule(index_words=index_words)
    )
    assert values(leaks, "doc_id", "item_id") == expected_leaks
    assert set(values(leaks, "score", "question_overlap", "answer_overlap")) == {
        (1, 1, 1),
        (1, 1, None),
    }


def test_detects_question_only_and_edited_leaks(spark):
    edited_words = f"{ITEMS[6][1]} {ITEMS[6][2]}".split()
    edited_words[7] = edited_words[20] = "changed"
    docs = documents(spark, [ITEMS[1][1], " ".join(edited_words), "clean", None])
    flags = collect_by_doc_id(
        flag_contaminated(docs, make_df(spark, ITEM_SCHEMA, ITEMS))
    )
    assert [flags[doc_id].item_ids for doc_id in range(4)] == [[1], [6], [], []]
    assert (flags[0].question_overlap, flags[0].answer_overlap) == (1, 0)
    assert (flags[1].question_overlap, flags[1].answer_overlap) == (28 / 30, 1)
    decontaminated = drop_contaminated(
        docs.union(docs), make_df(spark, ITEM_SCHEMA, ITEMS)
    )
    assert decontaminated.columns == docs.columns and values(
        decontaminated, "doc_id"
    ) == [2, 2, 3, 3]


@pytest.mark.parametrize("index_words, is_joined", [(1_000_000, False), (600, True)])
def test_keeps_clean_rows_sharing_doc_id_with_contaminated_rows(
    spark, index_words, is_joined
):
    texts = ["clean", *(f"{question} {answer}" for _, question, answer in ITEMS)]
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(doc_id, text) for doc_id in (1, None) for text in texts],
    )
    decontaminated = drop_contaminated(
        docs, make_df(spark, ITEM_SCHEMA, ITEMS), LeakRule(index_words=index_words)
    )
    assert values(decontaminated, "text") == ["clean", "clean"]
    assert ("Exchange" in get_physical_plan(decontaminated)) == is_joined


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(
            documents(spark, ["some text"]), make_df(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
    assert flag_contaminated(
        documents(spark, []), make_df(spark, ITEM_SCHEMA, ITEMS)
    ).isEmpty()


def test_splits_plain_text_into_question_and_answer(spark):
    texts = [
        "Why? Say. Answer: So. Yes.",
        "Why? So. Yes.",
        "One. Two.\nThree.",
        "Why?",
        None,
    ]
    items = split_items(
        make_df(spark, "item_id long, text string", list(enumerate(texts)))
    )
    assert [row.answer for row in items.collect()] == [
        " So. Yes.",
        " So. Yes.",
        "Three.",
        "",
        None,
    ]

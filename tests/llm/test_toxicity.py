"""Tests for Kneser-Ney toxicity scoring, using a synthetic vocabulary and invented toxic terms."""

from collections import Counter
from itertools import pairwise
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
from transitlake.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    label_texts,
    score_toxicity,
)

WORDS = make_vocabulary(400)
RARE_FORMS = [f"grumbl{suffix}" for suffix in make_vocabulary(300, seed=1)]
EXAMPLE = "text string, toxic int"


def make_examples(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate labeled texts.

    Toxic texts contain a toxic word, a rare form of a toxic stem, or a bigram of benign words.
    """
    rng, rows = Random(seed), []
    for i in range(count):
        is_toxic = i % 4 == 0
        toxic_term = ["snarfle", rng.choice(RARE_FORMS), "wet blanket"][i % 3]
        inserted_terms = (
            [toxic_term] * 3
            if is_toxic
            else rng.choices(["wet", "blanket", WORDS[0]], k=3)
        )
        segments = [
            f"{generate_text(rng, WORDS, rng.randint(5, 30))} {term}"
            for term in inserted_terms
        ]
        rows.append((" ".join(segments), int(is_toxic)))
    return rows


TRAINING_EXAMPLES = make_examples(0, 600)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, 1), ("", 0), ("unlabelled words", None)]
    return fit_toxicity(
        make_df(spark, EXAMPLE, TRAINING_EXAMPLES + edge_cases).repartition(3)
    )


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*make_examples(1, 240))
    scores = collect_by_doc_id(score_toxicity(documents(spark, texts), model))
    misclassified = [
        i for i, label in enumerate(labels) if (scores[i].score >= 0.5) != label
    ]
    assert len(misclassified) <= 2


@pytest.mark.parametrize("previous", ["", "wet", "snarfle", WORDS[0], "unseen"])
def test_both_models_are_probability_distributions(model, previous):
    bigrams = {
        (*pair, label)
        for text, label in TRAINING_EXAMPLES
        for pair in pairwise(["", *text.split()])
    }
    pooled_counts = Counter(word for _, word, _ in bigrams)
    likelihoods = model.models.likelihoods(
        [f"{previous} {word}" for word in pooled_counts]
    )
    probabilities = (
        likelihoods.values[likelihoods.offsets[1:] - 1]
        * np.array([*pooled_counts.values()])[:, None]
    )
    assert (probabilities > 0).all()
    assert probabilities.sum(axis=0) == pytest.approx([1, 1])


def test_unseen_word_backs_off_to_stem_and_word_order_affects_score(model):
    ratios = model.models.log_ratios(
        ["grumblezzz", "wet blanket", "blanket wet", "zzzz"]
    ).sums()
    assert (ratios > 2).tolist() == [True, True, False, False]


def test_duplicate_or_repetitive_toxic_texts_do_not_bias_benign_words(spark):
    repeated_word_text = f"{WORDS[0]} " * 3000
    repetitive_examples = [("snarfle pleasant snarfle meadow snarfle", 1)] * 300 + [
        (repeated_word_text, 1)
    ]
    models = fit_toxicity(
        make_df(spark, EXAMPLE, TRAINING_EXAMPLES + repetitive_examples)
    ).models
    assert (models.log_ratios(["meadow pleasant", repeated_word_text]).sums() < 0).all()


def test_edge_case_texts_score_low_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_text(Random(2), WORDS, 150_000)
    docs = documents(
        spark, [long_text + " snarfle" * 15_000, long_text, *EDGE_CASE_TEXTS]
    )
    scores = collect_by_doc_id(score_toxicity(docs, model))
    assert all(0 <= row.score <= 1 for row in scores.values())
    assert [scores[i].score for i in (2, 3, 4, 5)] == [0, 0, 0, 0]
    filtered_df = drop_toxic(docs.union(docs), model)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == sorted([*range(1, len(scores))] * 2)


def test_drop_toxic_keeps_clean_rows_with_shared_ids_without_shuffle(spark, model):
    rows = [
        (doc_id, text) for doc_id in (1, None) for text in ("snarfle " * 9, WORDS[0])
    ]
    filtered_df = drop_toxic(make_df(spark, "doc_id long, text string", rows), model)
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        [(1, WORDS[0]), (None, WORDS[0])]
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_drop_toxic_matches_filtering_by_score(spark, model):
    docs = documents(spark, [text for text, _ in make_examples(3, 200)]).repartition(3)
    expected_ids = values(score_toxicity(docs, model).where("score < 0.3"), "doc_id")
    assert (
        0 < len(expected_ids) < 200
        and values(drop_toxic(docs, model, 0.3), "doc_id") == expected_ids
    )


@pytest.mark.parametrize(
    "rows", [[], [("only ordinary", 0)], [("only toxic", 1), ("", 0)]]
)
def test_scores_are_zero_when_a_training_class_is_missing(spark, rows):
    model = fit_toxicity(make_df(spark, EXAMPLE, rows))
    assert values(
        score_toxicity(documents(spark, ["only toxic", None]), model), "score"
    ) == [0, 0]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_label_texts_returns_one_example_per_distinct_text(spark):
    rows = [(0, 0), (0, 1), (1, None), (2, 0), (3, 0), (4, 1), (None, 1), (9, 1)]
    labels = make_df(spark, "doc_id long, toxic int", rows)
    labeled_df = label_texts(documents(spark, ["a", "b", "c", "c", "c"]), labels)
    assert values(labeled_df, "text", "toxic") == [("a", 1), ("c", 0)]


def test_duplicate_rows_and_ids_do_not_add_examples_or_votes(spark):
    rows = [(0, "a")] * 3 + [(1, "b"), (1, "c"), (2, "a"), (3, "a")]
    labels = make_df(spark, "doc_id long, toxic int", [(0, 1), (1, 1), (2, 0), (3, 0)])
    labeled_df = label_texts(make_df(spark, "doc_id long, text string", rows), labels)
    assert values(labeled_df, "text", "toxic") == [("a", 0), ("b", 1), ("c", 1)]

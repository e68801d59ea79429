"""Tests for language identification on synthetic languages with overlapping alphabets."""

from dataclasses import replace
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
from tests.support.frames import make_df, values
from transitlake.llm.language import (
    build_codewords,
    fit_language_model,
    identify_languages,
)

ALPHABETS = [
    "aeinrst",
    "aeioumnl",
    "aeéènrsl",
    "aeäöchst",
    "aiukmnt",
    "aeobdgkl",
    "аеиклмн",
    "山川日月人",
]
LANGUAGES = {
    f"l{n}": make_vocabulary(500, alphabet, seed=n)
    for n, alphabet in enumerate(ALPHABETS)
}
EXAMPLE = "text string, lang string"


def make_examples(seed: int, n_per_language: int) -> list[tuple[str, str]]:
    rng = Random(seed)
    return [
        (generate_text(rng, words, 25), lang)
        for lang, words in LANGUAGES.items()
        for _ in range(n_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_examples(0, 80)
    rows += [rows[0]] * 300 + [(None, "l0"), ("123", "digits"), ("no label", None)]
    return fit_language_model(
        make_df(spark, EXAMPLE, rows), max_examples=320, feature_bits=12
    )


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 60])
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(languages):
    codewords = build_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= 0.3 * codewords.shape[1]
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_identifies_language_of_held_out_texts(spark, model):
    texts, langs = zip(*make_examples(1, 20))
    predictions = collect_by_doc_id(identify_languages(documents(spark, texts), model))
    assert tuple(predictions[doc_id].lang_pred for doc_id in range(len(texts))) == langs
    assert not any(row.ambiguous for row in predictions.values())


def test_corrects_bit_errors_from_inverted_classifiers(spark, model):
    signs = np.where(np.arange(model.code.shape[1]) < 3, -1, 1).astype(np.float32)
    texts, langs = zip(*make_examples(2, 3))
    corrupted_model = replace(model, weights=model.weights * signs)
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, texts), corrupted_model)
    )
    assert tuple(predictions[doc_id].lang_pred for doc_id in range(len(texts))) == langs
    assert min(row.corrected_bits for row in predictions.values()) >= 3


def test_decode_splits_ties_evenly_and_downweights_unreliable_bits(model):
    margins = (model.code[0] + model.code[1])[None] * 50.0
    uniform_model = replace(
        model, reliability=np.full(model.code.shape, 1 / model.code.shape[1])
    )
    assert uniform_model.decode(margins)[0, :2] == pytest.approx([0.5, 0.5])
    unreliable_bit, reliable_bit = np.flatnonzero(model.code[0] != model.code[1])[:2]
    margins[0, [unreliable_bit, reliable_bit]] = (
        9 * model.code[0, unreliable_bit],
        9 * model.code[1, reliable_bit],
    )
    uniform_model.reliability[:, unreliable_bit] /= 2
    assert uniform_model.decode(margins).argmax() == 1


def test_scores_full_text_and_flags_unseen_language_as_ambiguous(spark, model):
    rng = Random(3)
    mixed_text = f"{generate_text(rng, LANGUAGES['l0'], 5000)} {generate_text(rng, LANGUAGES['l6'], 90_000)}"
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, [mixed_text, "ξ"]), model)
    )
    assert predictions[0].lang_pred == "l6" and predictions[1].ambiguous


def test_texts_without_letters_are_undetermined_and_duplicates_get_same_prediction(
    spark, model
):
    docs = documents(spark, EDGE_CASE_TEXTS)
    predictions = collect_by_doc_id(
        identify_languages(docs.union(docs), model).distinct()
    )
    assert [row.lang_pred == "und" for _, row in sorted(predictions.items())] == [
        True
    ] * 5 + [False] * 3
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([("word", "xx")], ("xx", 1))]
)
def test_handles_empty_or_single_language_training_set(spark, rows, expected):
    model = fit_language_model(make_df(spark, EXAMPLE, rows))
    predictions = identify_languages(documents(spark, ["text"]), model)
    assert values(predictions, "lang_pred", "score") == [expected]

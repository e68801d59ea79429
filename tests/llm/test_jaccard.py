"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_vocabulary,
    with_conflicting_columns,
)
from tests.support.frames import make_df, values
from transitlake.llm import candidate_pools
from transitlake.llm.arrays import Ragged, lengths_to_offsets
from transitlake.llm.jaccard import JaccardJoin, SimilarityConfig
from transitlake.llm.partenum import compute_signatures

WORDS = make_vocabulary(5000)


def reference_shingles(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words}


def reference_similar_pairs(sets: list[set], threshold_percent: int) -> list[tuple]:
    pairs = (
        (left, right, len(sets[left] & sets[right]), len(sets[left] | sets[right]))
        for left, right in combinations(range(len(sets)), 2)
    )
    return [
        pair
        for pair in pairs
        if pair[2] and 100 * pair[2] >= threshold_percent * pair[3]
    ]


def reference_components(n_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(n_nodes))
    for left, right, *_ in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_mixed_corpus() -> list[str | None]:
    """Generate near-duplicate chains of varying size, exact duplicates and texts sharing a prefix."""
    rng, texts = Random(1), []
    for n_words, n_copies in [
        (6, 4),
        (12, 6),
        (35, 8),
        (68, 8),
        (90, 70),
        (135, 8),
        (700, 5),
    ]:
        variants = [rng.sample(WORDS, n_words)]
        for _ in range(n_copies):
            words = rng.choice(variants).copy()
            for _ in range(rng.randint(0, 1 + n_words // 45)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            variants.append(words[: len(words) - rng.randint(0, len(words) // 12)])
        texts += map(" ".join, variants)
    shared_prefix = rng.sample(WORDS, 50)
    texts += [
        " ".join(shared_prefix + rng.sample(WORDS, rng.randint(1, 40)))
        for _ in range(40)
    ]
    texts += [texts[30].upper().replace(" ", "\n\t")] * 60 + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [20, 50, 75, 90, 100])
@pytest.mark.parametrize("domain", [2**63, 2**40])
def test_signature_overlap_exceeds_spare_count_at_threshold(percent, domain):
    rng = np.random.default_rng(percent)
    for n_shared in [*range(1, 140), 255, 256, 257, 1000, 4096]:
        n_differing = n_shared * (100 - percent) // percent
        elements = rng.integers(-domain, domain, n_shared + n_differing)
        for n_left_only in (0, n_differing // 2):
            sets = [
                np.sort(elements[: n_shared + n_left_only]),
                np.sort(elements[n_left_only:]),
            ]
            result = compute_signatures(
                Ragged(
                    np.concatenate(sets), lengths_to_offsets([len(s) for s in sets])
                ),
                percent,
            )
            left, right = np.flatnonzero(result.band == (len(sets[0]) - 1).bit_length())
            shared_signatures = np.intersect1d(
                result.signatures[left], result.signatures[right]
            )
            assert len(shared_signatures) > max(result.spare[left], result.spare[right])


@pytest.mark.parametrize(
    "similarity, block_documents, max_hot",
    [
        (SimilarityConfig(), 512, 200_000),
        (SimilarityConfig(), 6, 0),
        (SimilarityConfig(2, 55), 16, 20),
    ],
)
def test_pairs_and_components_match_brute_force(
    spark, monkeypatch, similarity, block_documents, max_hot
):
    monkeypatch.setattr(candidate_pools, "_MAX_HOT_SIGNATURES", max_hot)
    monkeypatch.setattr(candidate_pools, "_SIGNATURES_AT_ONCE", 2000)
    texts = make_mixed_corpus()
    sets = [reference_shingles(text, similarity.words) for text in texts]
    pairs = reference_similar_pairs(sets, similarity.percent)
    join = JaccardJoin(
        documents(spark, texts).repartition(3), similarity, block_documents
    )

    expected = list(
        zip(range(len(sets)), map(len, sets), reference_components(len(sets), pairs))
    )
    assert values(join.components(), "doc_id", "n_shingles", "component_id") == expected
    representatives = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    assert values(join.membership(), "doc_id", "representative") == list(
        enumerate(representatives)
    )
    representative_pairs = [
        pair
        for pair in pairs
        if pair[0] in representatives and pair[1] in representatives
    ]
    assert (
        values(join.pairs(), "doc_id", "other_id", "shared", "union")
        == representative_pairs
    )


def test_default_threshold_is_75_percent_inclusive(spark):
    texts = [
        " ".join(words) for words in (WORDS[:7], WORDS[:8], WORDS[50:83], WORDS[50:93])
    ]
    components = JaccardJoin(documents(spark, texts)).components()
    assert values(components, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A  B"), (3, ""), (4, None), (None, "a b")]
    rows += [(5, "c"), (6, "d"), (7, "c"), (7, "d")]
    docs = with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))
    deduplicated = JaccardJoin(docs).one_per_component()
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == [1, 3, 4, 5, None]


def test_empty_input_produces_no_rows(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.one_per_component().isEmpty() and join.pairs().isEmpty()

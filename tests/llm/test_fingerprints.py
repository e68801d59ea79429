"""Tests for Merkle tree fingerprints against a pure Python reference implementation."""

import hashlib
import re
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, make_vocabulary
from tests.support.frames import make_df, get_physical_plan, values
from transitlake.llm.fingerprints import (
    fingerprint_documents,
    compute_tree_similarity,
    locate_edits,
    build_merkle_tree,
)

LINES = [
    f"{generate_text(Random(n), make_vocabulary(200), 6)}. Line {n}!" for n in range(80)
]


def reference_merkle_root(text: str | None) -> str:
    def digest(*parts: str) -> str:
        return hashlib.sha256(" ".join(parts).encode()).hexdigest()

    sections, section_ended = [], True
    for line in (text or "").split("\n"):
        sentences = re.findall("[^.!?]+[.!?]*|[.!?]+", line)
        paragraph_hash = digest(
            "paragraph",
            *[f"{digest(sentence)[:32]}{len(sentence)}" for sentence in sentences],
        )[:32]
        if section_ended or line.startswith("#"):
            sections.append([])
        sections[-1].append(paragraph_hash)
        section_ended = not line.strip(" \t\r") or paragraph_hash[0] in "01"
    return digest(
        "root",
        *[digest("section", *paragraph_hashes)[:32] for paragraph_hashes in sections],
    )


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a. b",
        "a.b",
        "a.\nb",
        "a.\n\nb",
        "a. b\n",
        "\n",
        "...",
        "a\n# b\nc",
    ]
    texts += ["\n".join(LINES), "\n".join(reversed(LINES)), "\n".join(LINES * 400)]
    fingerprints = fingerprint_documents(documents(spark, texts * 2))
    roots = [root for _, root in values(fingerprints, "doc_id", "fingerprint")]
    assert roots == [reference_merkle_root(text) for text in texts * 2]
    assert len(set(roots)) == len({text or "" for text in texts})
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_physical_plan(fingerprints)
    )


def test_tree_similarity_reflects_text_overlap(spark):
    text = "\n".join(LINES[:40])
    variants = [
        text,
        "\n".join(reversed(LINES[:40])),
        "\n".join(LINES[20:60]),
        "other",
        None,
    ]
    pairs = make_df(
        spark,
        "one string, other string",
        [*((text, variant) for variant in variants), (None, "")],
    )
    trees = [build_merkle_tree(col(name)) for name in pairs.columns]
    similarities = pairs.select(compute_tree_similarity(*trees)).collect()
    identical, reordered, half_overlap, unrelated, empty, both_empty = (
        row[0] for row in similarities
    )
    assert (identical, unrelated, empty, both_empty) == (1, 0, 0, 1)
    assert 0.99 < reordered < 1 and half_overlap == pytest.approx(0.5, abs=0.05)


def test_locates_edits_and_preserves_unchanged_section_hashes(spark):
    edited_lines = [
        *LINES[:5],
        "Inserted.",
        *LINES[5:30],
        "Changed.",
        *LINES[31:70],
        *LINES[71:],
    ]
    before = fingerprint_documents(documents(spark, ["\n".join(LINES), "same", None]))
    after = fingerprint_documents(
        documents(spark, ["\n".join(edited_lines), "same", ""])
    )
    edits = locate_edits(before.union(before), after)
    assert values(edits, "doc_id", "change", "line_no") == [
        (0, "added", 5),
        (0, "added", 31),
        (0, "removed", 30),
        (0, "removed", 70),
    ]
    old_hashes, new_hashes = (
        {section.digest for section in df.first().tree.sections}
        for df in (before, after)
    )
    assert len(old_hashes) > 6 and len(old_hashes - new_hashes) <= 4


def test_empty_input_produces_no_edits(spark):
    empty_df = fingerprint_documents(documents(spark, []))
    assert locate_edits(empty_df, empty_df).isEmpty()

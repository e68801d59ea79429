"""Tests that vectorized text operations match plain Python string handling."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from transitlake.llm.arrays import KeyIndex
from transitlake.llm.words import Words, shingle_sets


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=30), max_size=5))
def test_shingle_set_intersections_match_reference(texts):
    def get_reference_shingles(text):
        words = re.findall("[^ \t-\r]+", (text or "").replace("A", "a"))
        return {
            tuple(words[start : start + 3])
            for start in range(max(len(words) - 2, 1))
            if words
        }

    hashed = shingle_sets(texts, 3)
    assert hashed.lengths.tolist() == [
        len(get_reference_shingles(text)) for text in texts
    ]
    for i in range(len(texts)):
        for j in range(i):
            intersection = get_reference_shingles(texts[i]) & get_reference_shingles(
                texts[j]
            )
            assert len(np.intersect1d(hashed[i], hashed[j])) == len(intersection)


def test_words_ignore_case_unicode_form_and_punctuation_and_split_ideographs():
    words = Words.alphanumeric(
        ["“Straße” café—42 漢字", None, "STRASSE café ４２, 漢 字"]
    ).hashes()
    assert words.lengths.tolist() == [5, 0, 5]
    assert words[0].tolist() == words[2].tolist()


def test_stem_hash_matches_hash_of_identical_word():
    words = Words.alphanumeric(["walking walk wa klaw"])
    walking, walk, short, scrambled = words.hashes().values
    assert words.hashes(letters=4).values.tolist() == [walk, walk, short, scrambled]
    assert len({walking, walk, short, scrambled}) == 4


def test_key_index_finds_exactly_the_indexed_keys():
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    for keys in (np.sort(values[::2]), values[:0]):
        value_indices, key_indices = KeyIndex(keys).find(values)
        assert value_indices.tolist() == np.flatnonzero(np.isin(values, keys)).tolist()
        assert (keys[key_indices] == values[value_indices]).all()

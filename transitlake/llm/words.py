"""Convert texts to arrays of code points, words and hashed n-grams. Null is treated as empty."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from transitlake.llm.arrays import Ragged, mix64, lengths_to_offsets, concat_ranges

# Code point ranges for kana and CJK ideographs, which are written without spaces between words.
_UNSPACED_SCRIPTS = (
    range(0x3040, 0x3100),
    range(0x3400, 0xA000),
    range(0x20000, 0x32400),
)
CODE_POINT_BITS = 21

SEPARATOR, IN_WORD, OWN_WORD = range(3)


def fold_text(text: str | None) -> str:
    """Apply NFKC normalisation and case folding."""
    return unicodedata.normalize("NFKC", text or "").casefold()


def code_points(texts: Sequence[str]) -> Ragged:
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return Ragged(
        codes, lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
    )


def classify_characters(codes: np.ndarray, word_categories: str) -> np.ndarray:
    """Classify each character, given the Unicode categories (`L`, `M`, `N`) that form words."""
    distinct_codes = np.flatnonzero(np.bincount(codes, minlength=1))
    role_by_code = np.full(int(codes.max(initial=0)) + 1, SEPARATOR, np.uint8)
    for code in distinct_codes.tolist():
        if unicodedata.category(chr(code))[0] in word_categories:
            is_unspaced = any(code in script for script in _UNSPACED_SCRIPTS)
            role_by_code[code] = OWN_WORD if is_unspaced else IN_WORD
    return role_by_code[codes]


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. A word's hash is the sum of its (position, character) hashes."""

    letter_sums: np.ndarray
    word_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def between_blanks(cls, texts: Sequence[str | None]) -> "Words":
        """Split on ASCII whitespace and lowercase ASCII letters."""
        characters = code_points([f"{text or ''} " for text in texts])
        codes = characters.values
        lowercased = np.where(
            (codes >= ord("A")) & (codes <= ord("Z")), codes | 0x20, codes
        )
        is_word_char = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        return cls._of(
            Ragged(lowercased, characters.offsets), is_word_char.view(np.uint8)
        )

    @classmethod
    def alphanumeric(cls, texts: Sequence[str | None]) -> "Words":
        """Split normalised, case-folded texts into runs of letters, marks and digits.

        Each kana or ideograph is a separate word.
        """
        characters = code_points([f"{fold_text(text)} " for text in texts])
        return cls._of(characters, classify_characters(characters.values, "LMN"))

    @classmethod
    def _of(cls, characters: Ragged, roles: np.ndarray) -> "Words":
        is_word_char = roles != SEPARATOR
        continues_word = np.zeros(len(roles) + 1, bool)
        continues_word[1:-1] = (roles[1:] == IN_WORD) & (roles[:-1] == IN_WORD)
        starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_char & ~continues_word[1:]) + 1 - starts
        packed_chars = (
            concat_ranges(0, lengths) << CODE_POINT_BITS
            | characters.values[is_word_char]
        )
        text_offsets = np.searchsorted(starts, characters.offsets)
        return cls(
            lengths_to_offsets(mix64(packed_chars)),
            lengths_to_offsets(lengths),
            text_offsets,
        )

    def hashes(self, letters: int | None = None) -> Ragged:
        """Return 64-bit word hashes per text, using only the first `letters` characters if set."""
        starts = self.word_offsets[:-1]
        ends = self.word_offsets[1:]
        if letters is not None:
            ends = np.minimum(ends, starts + letters)
        return Ragged(
            self.letter_sums[ends] - self.letter_sums[starts], self.text_offsets
        )


def _ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of `n` words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(num_ngrams, np.int64)
    for offset in range(n):
        hashes = mix64(hashes + word_hashes[offset : offset + num_ngrams])
    return hashes


def shingle_sets(texts: Sequence[str | None], n: int) -> Ragged:
    """Return the sorted hashes of each text's distinct shingles of `n` whitespace-separated words.

    A text with fewer than `n` words yields one shingle of all its words, or none if it has no words.
    """
    word_hashes = Words.between_blanks(texts).hashes()
    lengths = word_hashes.lengths
    counts = np.where(lengths > 0, np.maximum(lengths - n + 1, 1), 0)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, n))
    padded = np.zeros(padded_offsets[-1], np.int64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes.values
    shingles = Ragged(
        _ngram_hashes(padded, n)[concat_ranges(padded_offsets[:-1], counts)],
        lengths_to_offsets(counts),
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.where(is_first_occurrence[:-1])

"""Tests that cached token counts match the tokenizer libraries and each text is encoded once."""

import os

import pytest
from pyspark.sql.functions import lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support.frames import list_data_files, make_df, values
from transitlake.llm.token_counts import count_tokens, read_cached_counts
from transitlake.llm.tokenizer_files import TokenizerFile
from transitlake.operators import joins

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    "Two  blanks ",
    "two blanks",
    "<s> a </s> <|endoftext|>",
    "long text " * 30_000,
]


def make_reference_counter(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == PIECES:
        return lambda text: len(SentencePieceProcessor(model_file=path).encode(text))
    return lambda text: len(
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "name, broadcast_limit", [(PIECES, 10**6), (PIECES, 0), (BYTES, 10**6)]
)
def test_counts_match_reference_tokenizer(
    spark, tmp_path, monkeypatch, name, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    counts = count_tokens(
        documents(spark, TEXTS * 2), TokenizerFile.load(name), str(tmp_path)
    )
    sizes = [
        (len(text.encode()), make_reference_counter(name)(text))
        for text in (x or "" for x in TEXTS)
    ]
    expected = [(doc_id, *size) for doc_id, size in enumerate(sizes * 2)]
    assert values(counts, "doc_id", "n_bytes", "n_tokens") == expected


def test_cache_appends_only_distinct_misses_and_isolates_tokenizers(spark, tmp_path):
    tokenizer = TokenizerFile.load(PIECES)
    cache_dir = str(tmp_path)
    count_tokens(documents(spark, ["a", "b", "a", None, ""]), tokenizer, cache_dir)
    assert read_cached_counts(spark, tokenizer, cache_dir).count() == 3
    files_before = list_data_files(tmp_path)
    assert (
        count_tokens(documents(spark, ["B", "A"]), tokenizer, cache_dir, lower).count()
        == 2
    )
    assert count_tokens(documents(spark, []), tokenizer, cache_dir).isEmpty()
    assert list_data_files(tmp_path) == files_before
    count_tokens(documents(spark, ["b", "c", "c"]), tokenizer, cache_dir)
    assert read_cached_counts(spark, tokenizer, cache_dir).count() == 4
    assert read_cached_counts(spark, TokenizerFile.load(BYTES), cache_dir).isEmpty()


def test_duplicates_in_input_or_cache_preserve_row_count(spark, tmp_path):
    tokenizer = TokenizerFile.load(PIECES)
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c d")]
    docs = make_df(spark, "doc_id long, text string", rows)
    first_run = values(
        count_tokens(docs, tokenizer, str(tmp_path)), "doc_id", "n_tokens"
    )
    read_cached_counts(spark, tokenizer, str(tmp_path)).write.parquet(
        str(next(tmp_path.iterdir())), "append"
    )
    second_run = values(
        count_tokens(docs, tokenizer, str(tmp_path)), "doc_id", "n_tokens"
    )
    assert first_run == second_run == [(1, 1), (1, 1), (1, 1), (None, 2)]

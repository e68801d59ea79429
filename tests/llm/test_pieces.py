"""Tests for n-best segmentation against exhaustive enumeration and for lossless round trips."""

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support.frames import make_df, values
from transitlake.llm.piece_model import SCORE_UNIT, read_piece_model
from transitlake.llm.pieces import decode_pieces, encode_pieces, segmentation
from transitlake.llm.tokenizer_files import TokenizerFile


@pytest.fixture(scope="module")
def file():
    return TokenizerFile.load("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(file):
    return read_piece_model(file)


def get_ranked_segmentations(
    spark, texts, model, n_best: int
) -> list[list[tuple[float, list[int]]]]:
    """Return the n-best segmentations of each text as (log-probability, ids), best first."""
    encoded = encode_pieces(documents(spark, texts), model, n_best).orderBy("doc_id")
    ranked = encoded.select(
        "log_prob", "alternatives.log_prob", *map(segmentation, range(n_best))
    )
    return [
        list(zip([best_score, *alt_scores], paths))
        for best_score, alt_scores, *paths in ranked.collect()
    ]


def enumerate_segmentations(text: str, model) -> list[tuple[int, list[int]]]:
    if not text:
        return [(0, [])]
    prefix_matches = [
        (end, model.ids[text[:end]])
        for end in range(1, len(text) + 1)
        if text[:end] in model.ids
    ]
    edges = [
        (end, model.scores[piece_id], [piece_id]) for end, piece_id in prefix_matches
    ]
    if text[0] not in model.ids:
        edges.append((1, model.unknown_score, model.spell_unknown(text[0])))
    return [
        (score + suffix_score, ids + suffix_ids)
        for end, score, ids in edges
        for suffix_score, suffix_ids in enumerate_segmentations(text[end:], model)
    ]


def test_n_best_matches_exhaustive_enumeration(spark, model):
    texts = [
        "a",
        "",
        "the the the",
        "unhappily so",
        "  in   a\nb",
        "aaaaaaaaaa",
        "né😀e 12",
        "😀",
    ]
    for text, actual in zip(texts, get_ranked_segmentations(spark, texts, model, 12)):
        reference_scores = {
            tuple(ids): score / SCORE_UNIT
            for score, ids in enumerate_segmentations(model.normalise(text), model)
        }
        assert [score for score, _ in actual] == sorted(
            reference_scores.values(), reverse=True
        )[:12]
        assert all(reference_scores.pop(tuple(ids)) == score for score, ids in actual)


@pytest.mark.parametrize("extra_pieces", [[], ["a▁b"]])
def test_unigram_n_best_matches_sentencepiece(spark, extra_pieces):
    rng, proto = Random(0), ModelProto()
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in "▁ a b c ab bc ca abc ▁a ▁ab ▁c cab".split() + extra_pieces:
        proto.pieces.add(piece=piece, score=-rng.uniform(1, 6))
    file = TokenizerFile("sentencepiece", proto.SerializeToString())
    processor = SentencePieceProcessor(model_proto=file.content)
    texts = ["abca  bc ", "cabc", "b"]
    for text, actual in zip(
        texts, get_ranked_segmentations(spark, texts, read_piece_model(file), 5)
    ):
        assert [ids for _, ids in actual] == processor.nbest_encode_as_ids(text, 5)


def test_segmentations_round_trip_with_decode_pieces_and_sentencepiece(
    spark, model, file
):
    rng = Random(1)
    texts = [
        "".join(rng.choices("the quick  \n\tñß漢😀▁<s>0", k=300)) for _ in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " leading and trailing ",
        "many different words " * 60_000,
    ]
    encoded = encode_pieces(documents(spark, texts * 2), model, n_best=2).cache()
    assert values(decode_pieces(encoded, model), "doc_id", "text") == list(
        enumerate(texts * 2)
    )
    processor = SentencePieceProcessor(model_proto=file.content)
    for doc_id, row in collect_by_doc_id(
        encoded.withColumn("second", segmentation(1))
    ).items():
        assert row.round_trip and row.n_tokens == len(row.ids or [])
        for ids in filter(None, (row.ids, row.second)):
            assert processor.decode(ids) == texts[doc_id % len(texts)]
    encoded.unpersist()


def test_decode_handles_null_special_and_invalid_token_ids(spark, model):
    rows = [
        (0, None),
        (1, []),
        (2, [1, model.ids[" a"], 2]),
        (3, [None, 10**6]),
        (4, [3 + 0xE2]),
    ]
    texts = decode_pieces(make_df(spark, "doc_id long, ids array<int>", rows), model)
    assert [text for _, text in values(texts, "doc_id", "text")] == [
        None,
        "",
        "a",
        "⁇  ⁇ ",
        "�",
    ]


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_null_or_empty_input_produces_no_tokens(spark, model, texts):
    assert values(encode_pieces(documents(spark, texts), model, 1), "n_tokens") == [
        0
    ] * len(texts)

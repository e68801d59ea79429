"""Encode texts as their N-best SentencePiece segmentations, and decode token ids to text.

Encoding is lossless if the model has byte fallback and no normalisation rules. Null text yields
null ids, and empty text yields an empty array. Duplicate rows are preserved. Score ties are broken
in favour of the path whose later pieces are longer.
"""

import heapq
import re
from collections.abc import Iterator, Sequence
from functools import cache, partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat, get, reverse, size
from pyspark.sql.pandas.types import from_arrow_schema

from transitlake.llm.arrays import Ragged, lengths_to_offsets, iter_text_chunks
from transitlake.llm.piece_lattice import NO_ALTERNATIVE_GAP, Lattice
from transitlake.llm.piece_model import SCORE_UNIT, PieceModel

_WORD_PATTERN = re.compile(" *[^ ]+| +")
_CHUNK_BYTES = 1024 * 1024
_DECODE_CHUNK_ROWS = 256

_EDIT_TYPE = pa.struct(
    {"at": pa.int32(), "removed": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVE_TYPE = pa.struct({"log_prob": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.list_(pa.int32()),
        "log_prob": pa.float64(),
        "alternatives": pa.list_(_ALTERNATIVE_TYPE),
        "round_trip": pa.bool_(),
    }
)


def encode_pieces(docs: DataFrame, model: PieceModel, n_best: int = 4) -> DataFrame:
    """Encode each (`doc_id`, `text`) row as its best segmentation and `n_best` - 1 alternatives.

    `n_tokens`, `ids` and `log_prob` describe the best segmentation, and `round_trip` is true if
    decoding it reproduces the text. The others differ in only a few words, so `alternatives` stores
    just their `log_prob` and `edits`, best first. Use `segmentation` to reconstruct their ids.
    Other input columns are not read.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        partial(_encode_batches, model, n_best), from_arrow_schema(_ENCODED_SCHEMA)
    )


def segmentation(rank: int) -> Column:
    """Return the ids of an encoded row's segmentation at zero-based `rank`, or null if absent."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["at"] + edit["removed"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["at"]), edit["ids"], suffix)

    if rank == 0:
        return col("ids")
    return aggregate(
        reverse(get("alternatives", rank - 1)["edits"]), col("ids"), apply_edit
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each (`doc_id`, `ids`) row to (`doc_id`, `text`). A null array yields null text.

    Null or out-of-range ids decode as the unknown piece, and invalid UTF-8 as U+FFFD.
    """
    token_ids = encoded.selectExpr(
        "bigint(doc_id)", "transform(ids, x -> coalesce(x, -1)) AS ids"
    )
    return token_ids.mapInArrow(
        partial(_decode_batches, model), "doc_id bigint, text string"
    )


def _encode_batches(
    model: PieceModel, n_best: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, chunk_bytes=_CHUNK_BYTES):
        texts = chunk["text"].to_pylist()
        lattice, spans = _build_word_lattice(
            [model.normalise(text) for text in texts], model
        )
        ids_by_span = lattice.ids.take(spans.values)
        ids = Ragged(ids_by_span.values, ids_by_span.offsets[spans.offsets])
        scores = Ragged(lattice.scores[spans.values], spans.offsets).sums()
        columns = {
            "doc_id": chunk["doc_id"],
            "n_tokens": ids.lengths,
            "ids": pc.if_else(chunk["text"].is_valid(), ids.to_arrow(), None),
            "log_prob": scores / SCORE_UNIT,
            "alternatives": list(
                _find_alternative_segmentations(
                    lattice, spans, ids_by_span.offsets, scores, n_best
                )
            ),
            "round_trip": [
                (original or "") == decoded
                for original, decoded in zip(texts, model.decode(ids))
            ],
        }
        yield pa.record_batch(columns, schema=_ENCODED_SCHEMA)


def _build_word_lattice(
    texts: Sequence[str], model: PieceModel
) -> tuple[Lattice, Ragged]:
    """Build a lattice over the distinct words and return it with each text's span sequence."""
    split = (
        _WORD_PATTERN.findall
        if model.splits_at_blanks
        else lambda text: [text] if text else []
    )
    words = pa.array([split(text) for text in texts], pa.list_(pa.string()))
    encoded_words = words.flatten().dictionary_encode()
    lattice = Lattice(encoded_words.dictionary.to_pylist(), model)
    word_spans = lattice.spans.take(encoded_words.indices.to_numpy())
    return lattice, Ragged(
        word_spans.values, word_spans.offsets[lengths_to_offsets(words.value_lengths())]
    )


def _find_alternative_segmentations(
    lattice: Lattice,
    spans: Ragged,
    token_offsets: np.ndarray,
    scores: np.ndarray,
    n_best: int,
) -> Iterator[list[tuple]]:
    """Yield the next-best segmentations of each text.

    Only the `n_best` - 1 spans with the smallest score gaps can differ from the best path, since
    changing each one alone already yields that many alternatives. Their paths are enumerated with
    A*, and the top-scoring combinations are kept.
    """
    gaps = Ragged(lattice.gaps[spans.values], spans.offsets)

    @cache
    def get_alternative_paths(span: int) -> list[tuple[int, int, list[int]]]:
        best_ids = lattice.ids[span].tolist()
        paths = lattice.best_paths(span, n_best)
        return [(loss, len(best_ids), ids) for loss, ids in paths if ids != best_ids]

    for row, row_start in enumerate(spans.offsets[:-1]):
        span_indices = (
            np.sort(np.argsort(gaps[row], kind="stable")[: n_best - 1]) + row_start
        )
        beam = [(0, [])]
        for span_index in span_indices[
            gaps.values[span_indices] < NO_ALTERNATIVE_GAP
        ].tolist():
            edit_offset = int(token_offsets[span_index] - token_offsets[row_start])
            candidates = [
                (loss + span_loss, [*edits, (edit_offset, num_removed, ids)])
                for loss, edits in beam
                for span_loss, num_removed, ids in get_alternative_paths(
                    int(spans.values[span_index])
                )
            ]
            beam = heapq.nsmallest(n_best, beam + candidates, key=itemgetter(0))
        yield [((scores[row] - loss) / SCORE_UNIT, edits) for loss, edits in beam[1:]]


def _decode_batches(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DECODE_CHUNK_ROWS):
            doc_ids, ids = batch.slice(start, _DECODE_CHUNK_ROWS).columns
            texts = pa.array(model.decode(Ragged.from_arrow(ids)), pa.string())
            yield pa.record_batch(
                {"doc_id": doc_ids, "text": pc.if_else(ids.is_valid(), texts, None)}
            )

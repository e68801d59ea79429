"""Load a SentencePiece model as the vocabulary, log-probabilities and trie used by the lattice."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from transitlake.llm.arrays import KeyIndex, Ragged
from transitlake.llm.tokenizer_files import TokenizerFile
from transitlake.llm.words import CODE_POINT_BITS

# Scores are fixed-point integers in units of 1 / SCORE_UNIT, so sums are order-independent.
SCORE_UNIT = 1 << 20
NO_PIECE = -1

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10 * SCORE_UNIT


@dataclass(frozen=True)
class Trie:
    """Array-backed trie over the vocabulary.

    `steps` indexes transitions by node and character. For each transition, `node` holds its target
    and `piece` the id of the piece it completes, or `NO_PIECE`.
    """

    steps: KeyIndex
    node: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, vocab: dict[str, int]) -> "Trie":
        nodes = {"": 0}
        for piece in vocab:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        transitions = sorted(
            (
                nodes[prefix[:-1]] << CODE_POINT_BITS | ord(prefix[-1]),
                node,
                vocab.get(prefix, NO_PIECE),
            )
            for prefix, node in nodes.items()
            if prefix
        )
        keys, targets, piece_ids = np.array(transitions).T.copy()
        return cls(KeyIndex(keys), targets, piece_ids)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with space markers replaced by plain spaces.

    `scores` and `surfaces` are indexed by piece id.
    """

    ids: dict[str, int]
    scores: np.ndarray
    surfaces: pa.BinaryArray
    trie: Trie
    longest: int
    splits_at_blanks: bool
    byte_ids: dict[int, int]
    unknown_id: int
    unknown_score: int
    prefix: str
    normaliser: SentencePieceProcessor | None

    def normalise(self, text: str | None) -> str:
        """Normalise text for segmentation. If the model has no rules, only prepend `prefix`."""
        if self.normaliser is not None:
            return self.normaliser.normalize(text or "").replace(_SPACE_MARKER, " ")
        return self.prefix + text if text else ""

    def spell_unknown(self, character: str) -> list[int]:
        """Encode an out-of-vocabulary character, using byte fallback if the model supports it."""
        if not self.byte_ids:
            return [self.unknown_id]
        return [self.byte_ids[byte] for byte in character.encode()]

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row to text. Control ids decode as empty and out-of-range ids as unknown."""
        in_range = (ids.values >= 0) & (ids.values < len(self.surfaces))
        pieces = self.surfaces.take(np.where(in_range, ids.values, self.unknown_id))
        rows = pa.ListArray.from_arrays(pa.array(ids.offsets, pa.int32()), pieces)
        joined = pc.binary_join(rows, b"").to_pylist()
        return [
            text.decode(errors="replace").removeprefix(self.prefix) for text in joined
        ]


def read_piece_model(file: TokenizerFile) -> PieceModel:
    """Parse a SentencePiece .model file.

    Unigram models store log-probabilities. BPE models only rank their pieces, so probabilities are
    derived from the ranks using Zipf's law. The best path is then a valid segmentation that
    SentencePiece can decode, but it may differ from the result of applying the BPE merges.
    """
    proto = ModelProto.FromString(file.content)
    piece_types = ModelProto.SentencePiece
    vocab, byte_ids, surfaces = {}, {}, []
    for piece_id, entry in enumerate(proto.pieces):
        surface = b""
        if entry.type in (piece_types.NORMAL, piece_types.USER_DEFINED):
            piece = entry.piece.replace(_SPACE_MARKER, " ")
            surface, vocab[piece] = piece.encode(), piece_id
        elif entry.type == piece_types.BYTE:
            byte = int(entry.piece.strip("<>"), 16)
            surface, byte_ids[byte] = bytes([byte]), piece_id
        elif entry.type == piece_types.UNKNOWN:
            surface = proto.trainer_spec.unk_surface.encode()
        surfaces.append(surface)

    vocab_ids = list(vocab.values())
    log_probs = np.array([entry.score for entry in proto.pieces])
    if proto.trainer_spec.model_type == TrainerSpec.BPE:
        zipf_weights = 1 / np.arange(1, len(vocab_ids) + 1)
        log_probs[vocab_ids] = np.log(zipf_weights / zipf_weights.sum())
    scores = np.round(log_probs * SCORE_UNIT).astype(np.int64)

    norm_spec = proto.normalizer_spec
    processor = SentencePieceProcessor(model_proto=file.content)
    needs_normaliser = (
        norm_spec.precompiled_charsmap or norm_spec.remove_extra_whitespaces
    )
    return PieceModel(
        ids=vocab,
        scores=scores,
        surfaces=pa.array(surfaces, pa.binary()),
        trie=Trie.of(vocab),
        longest=max(map(len, vocab)),
        splits_at_blanks=not any(" " in piece.lstrip(" ") for piece in vocab),
        byte_ids=byte_ids,
        unknown_id=processor.unk_id(),
        unknown_score=int(scores[vocab_ids].min()) - _UNKNOWN_PENALTY,
        prefix=" " if norm_spec.add_dummy_prefix else "",
        normaliser=processor if needs_normaliser else None,
    )

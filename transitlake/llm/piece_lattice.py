"""Subword segmentation lattice with N-best path search (Nagata, 1994).

A forward Viterbi pass computes the best score for reaching each position. These scores are an exact
heuristic for a backward A* search, which therefore finds paths in score order.

The lattice is split into spans at boundaries that no piece crosses. Paths in different spans are
independent, so the forward pass is vectorised over all spans.
"""

import bisect
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import itemgetter

import numpy as np

from transitlake.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from transitlake.llm.piece_model import NO_PIECE, PieceModel
from transitlake.llm.words import CODE_POINT_BITS, code_points

NO_ALTERNATIVE_GAP = 1 << 62


class Lattice:
    """Segmentation lattice for a batch of non-empty strings.

    `spans` lists the spans of each string. For each span, `ids` holds the best path, `scores` its
    score, and `gaps` the score difference between the best and second-best paths.
    """

    def __init__(self, strings: Sequence[str], model: PieceModel):
        self._text, self._model = "".join(strings), model
        characters = code_points(strings)
        start, end, piece_id = _find_edges(characters, model)
        is_boundary = np.ones(len(self._text) + 1, bool)
        max_end = np.zeros(len(self._text), np.int64)
        np.maximum.at(max_end, start, end)
        is_boundary[1:] = np.maximum.accumulate(max_end) == np.arange(
            1, len(is_boundary)
        )
        self._cuts = np.flatnonzero(is_boundary)
        span_offsets = np.searchsorted(self._cuts, characters.offsets)
        self.spans = Ragged(np.arange(span_offsets[-1]), span_offsets)

        # Position 0 has score 0 and serves as the shared start node of every span.
        source = np.where(is_boundary[start], 0, start)
        score = np.append(model.scores, model.unknown_score)[piece_id]
        self._forward = self._viterbi(source, end, score)
        self.scores = self._forward[self._cuts[1:]]

        loss = self._forward[end] - self._forward[source] - score
        best_edge = np.zeros(len(is_boundary), np.int64)
        optimal_edges = np.flatnonzero(loss == 0)
        np.maximum.at(best_edge, end[optimal_edges], optimal_edges)
        piece_ends = self._trace_back(source, best_edge)
        path = Ragged(
            best_edge[piece_ends], np.searchsorted(piece_ends, self._cuts, side="right")
        )
        self.ids = self._spell(
            Ragged(piece_id[path.values], path.offsets),
            characters.values[piece_ends - 1],
        )

        # The second-best path deviates from the best path through a single alternative edge.
        loss[best_edge[1:]] = NO_ALTERNATIVE_GAP
        min_alternative_loss = np.full(len(is_boundary), NO_ALTERNATIVE_GAP)
        np.minimum.at(min_alternative_loss, end, loss)
        self.gaps = np.minimum.reduceat(
            min_alternative_loss[piece_ends], path.offsets[:-1]
        )

    def best_paths(self, span: int, n: int) -> list[tuple[int, list[int]]]:
        """Find a span's `n` best paths by backward A*, each with its loss relative to the best."""
        span_start, span_end = self._cuts[span : span + 2]
        text = self._text[span_start:span_end]
        forward = [0, *self._forward[span_start + 1 : span_end + 1].tolist()]
        # Each hypothesis is (loss of the completed path, position, linked list of pieces).
        queue, paths = [(0, len(text), None)], []
        while queue:
            loss, position, tail = queue.pop(0)
            if position == 0:
                paths.append((loss, list(_flatten_linked_list(tail))))
            for start, ids, score in self._edges_into(text, position):
                hypothesis = (
                    loss + forward[position] - forward[start] - score,
                    start,
                    (ids, tail),
                )
                bisect.insort(queue, hypothesis, key=itemgetter(0, 1))
            # The heuristic is exact, so the queue can be pruned to the number of paths still needed.
            del queue[n - len(paths) :]
        return paths

    def _edges_into(self, text: str, end: int) -> Iterator[tuple[int, list[int], int]]:
        for start in range(max(end - self._model.longest, 0), end):
            if (piece_id := self._model.ids.get(text[start:end])) is not None:
                yield start, [piece_id], int(self._model.scores[piece_id])
            elif start == end - 1:
                yield start, self._model.spell_unknown(
                    text[start]
                ), self._model.unknown_score

    def _viterbi(
        self, source: np.ndarray, end: np.ndarray, score: np.ndarray
    ) -> np.ndarray:
        """Compute each position's best score from the start of its span, one depth at a time."""
        depth = concat_ranges(0, np.diff(self._cuts))
        depth = depth.astype(np.min_scalar_type(depth.max(initial=0)))[end - 1]
        order = np.argsort(depth, kind="stable")
        forward = np.full(len(self._text) + 1, -NO_ALTERNATIVE_GAP)
        forward[0] = 0
        for lo, hi in pairwise(lengths_to_offsets(np.bincount(depth))):
            edges = order[lo:hi]
            np.maximum.at(forward, end[edges], forward[source[edges]] + score[edges])
        return forward

    def _trace_back(self, source: np.ndarray, best_edge: np.ndarray) -> np.ndarray:
        """Backtrack along the best paths and return the end position of each piece."""
        is_piece_end = np.zeros(len(best_edge), bool)
        positions = self._cuts[1:]
        while len(positions):
            is_piece_end[positions] = True
            positions = source[best_edge[positions]]
            positions = positions[positions > 0]
        return np.flatnonzero(is_piece_end)

    def _spell(self, pieces: Ragged, last_characters: np.ndarray) -> Ragged:
        """Convert pieces to token ids, expanding out-of-vocabulary characters to fallback ids."""
        unknown = np.flatnonzero(pieces.values == NO_PIECE)
        fallbacks = [
            self._model.spell_unknown(chr(code)) for code in last_characters[unknown]
        ]
        lengths = np.ones(len(pieces.values), np.int64)
        lengths[unknown] = [len(fallback) for fallback in fallbacks]
        ids = np.repeat(pieces.values.astype(np.int32), lengths)
        offsets = lengths_to_offsets(lengths)
        ids[concat_ranges(offsets[unknown], lengths[unknown])] = [
            x for ids in fallbacks for x in ids
        ]
        return Ragged(ids, offsets[pieces.offsets])


def _find_edges(
    characters: Ragged, model: PieceModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Traverse the trie to find the start, end and id of every piece in the strings.

    Every character gets its own edge, with id `NO_PIECE` if it is out of vocabulary.
    """
    codes = characters.values
    string_end = np.repeat(characters.offsets[1:], characters.lengths)
    start = np.arange(len(codes))
    node = np.zeros(len(codes), np.int64)
    edges = [(start, start + 1, np.full(len(codes), NO_PIECE))]
    for length in range(1, model.longest + 1):
        found, transition = model.trie.steps.find(
            node << CODE_POINT_BITS | codes[start + length - 1]
        )
        start = start[found]
        node = model.trie.node[transition]
        piece_id = model.trie.piece[transition]
        if length == 1:
            edges[0][2][start] = piece_id
        else:
            matches = np.flatnonzero(piece_id != NO_PIECE)
            edges.append((start[matches], start[matches] + length, piece_id[matches]))
        active = np.flatnonzero(start + length < string_end[start])
        start, node = start[active], node[active]
    return tuple(np.concatenate(column) for column in zip(*edges))


def _flatten_linked_list(node: tuple | None) -> Iterator[int]:
    while node is not None:
        ids, node = node
        yield from ids

"""Segmentation lattice for a SentencePiece vocabulary, with Viterbi and n-best decoding.

All operations work on UTF-8 bytes, with a plain space in place of the model's word boundary marker.
"""

import heapq
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from skyledger.llm.batches import counts_to_offsets

_WORD_MARKER = "▁"
_NO_PIECE = -1
_CHUNK_START = 256
# Scores are quantised to this unit so that sums are exact and ties do not depend on summation order.
_SCORE_UNIT = 2.0**-16
# Below this many unfinished chunks, a NumPy call per byte is slower than a plain Python loop.
_SMALL_CHUNK_COUNT = 8


class PieceModel:
    """The vocabulary of a SentencePiece model with byte fallback, its log-probabilities, and a trie for lookup.

    Unigram models provide log-probabilities. BPE models only provide ranks, which are converted using Zipf's law.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        vocab = [model.id_to_piece(piece_id) for piece_id in range(len(model))]
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(vocab))
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = {
            piece_id: vocab[piece_id].replace(_WORD_MARKER, " ").encode()
            for piece_id in normal_ids
        }
        # Whether two adjacent bytes can belong to one character or piece. If not, every path has a node between them.
        self.may_join = np.zeros((256, 256), bool)
        self.may_join[:, 0x80:0xC0] = True
        self.may_join[
            tuple(zip(*{pair for piece in pieces.values() for pair in pairwise(piece)}))
        ] = True
        bytes_by_id = pieces | {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.spellings = [
            bytes_by_id.get(piece_id, b"") for piece_id in range(len(vocab))
        ]

        scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
        if np.array_equal(scores, np.round(scores)):
            frequencies = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
            scores = np.log(frequencies / frequencies.sum())
        # Fallback bytes score lower than any normal piece. The extra last entry is the score of _NO_PIECE.
        self.scores = np.append(
            np.full(len(vocab), np.floor(scores.min()) - 1), -np.inf
        )
        self.scores[normal_ids] = np.round(scores / _SCORE_UNIT) * _SCORE_UNIT
        self._build_trie(pieces)

    def _build_trie(self, pieces: dict[int, bytes]) -> None:
        """Build a double-array trie. A transition to ``base[state] + byte`` is valid if its ``parent`` is ``state``."""
        children: dict[bytes, set[int]] = {}
        for piece in pieces.values():
            for length, byte in enumerate(piece):
                children.setdefault(piece[:length], set()).add(byte)
        states = {b"": 0}
        bases = {}
        next_free_slot = _CHUNK_START
        for prefix, next_bytes in children.items():
            bases[prefix] = base = next_free_slot - min(next_bytes)
            states.update({prefix + bytes([byte]): base + byte for byte in next_bytes})
            next_free_slot = base + max(next_bytes) + 1

        self.base, self.parent, self.piece = np.full(
            (3, next_free_slot + _CHUNK_START), [[0], [-1], [_NO_PIECE]], np.int32
        )
        self.base[[states[prefix] for prefix in bases]] = list(bases.values())
        self.parent[list(states.values())[1:]] = [
            states[prefix[:-1]] for prefix in states if prefix
        ]
        self.piece[[states[piece] for piece in pieces.values()]] = list(pieces)


class Lattice:
    """Lattices and forward Viterbi scores for a batch of text chunks. No piece crosses a chunk boundary.

    Chunk ``c`` has the nodes ``starts[c]..ends[c]``: one before its first byte, and one after each byte.
    """

    def __init__(self, model: PieceModel, data: np.ndarray, sizes: np.ndarray):
        self._model = model
        self.starts = counts_to_offsets(sizes + 1)[:-1]
        self.ends = self.starts + sizes
        self._edges = self._match(
            np.insert(data.astype(np.int16), counts_to_offsets(sizes), _CHUNK_START)
        )
        num_nodes = self._edges.shape[1]
        # Per node: the best path's score, the length of its last piece, and its margin over the second-best path.
        self.forward = np.zeros(num_nodes)
        self._step = np.zeros(num_nodes, np.int64)
        self.lead = np.full(num_nodes, np.inf)
        self._viterbi(sizes)

    def _match(self, symbols: np.ndarray) -> np.ndarray:
        """Build the edge table, where ``[length - 1, node]`` is the id of the piece of that length ending at that node."""
        model, rows = self._model, []
        nodes = np.flatnonzero((symbols & 0xC0 != 0x80) & (symbols != _CHUNK_START))
        char_starts = nodes
        states = np.zeros(len(nodes), np.int32)
        while len(nodes) or len(rows) < 4:
            next_states = model.base.take(states) + symbols.take(nodes)
            valid_indices = np.flatnonzero(model.parent.take(next_states) == states)
            nodes = nodes.take(valid_indices)
            states = next_states.take(valid_indices)
            rows.append(np.full(len(symbols), _NO_PIECE, np.int32))
            rows[-1][nodes] = model.piece.take(states)
            nodes = nodes + 1
        edges = np.array(rows)

        # Use byte fallback for out-of-vocabulary characters.
        continuation_counts = np.searchsorted(
            [0xC0, 0xE0, 0xF0], symbols[char_starts], side="right"
        )
        is_unknown = (
            edges[continuation_counts, char_starts + continuation_counts] == _NO_PIECE
        )
        for offset in range(4):
            nodes = char_starts[is_unknown & (continuation_counts >= offset)] + offset
            edges[0, nodes] = model.byte_ids[symbols[nodes]]
        return edges

    def _viterbi(self, sizes: np.ndarray) -> None:
        """Run the Viterbi forward pass one byte at a time, vectorised across chunks."""
        starts, offset = self.starts, 0
        while len(starts) >= _SMALL_CHUNK_COUNT:
            offset += 1
            nodes = starts + offset
            lengths = np.arange(1, min(offset, len(self._edges)) + 1)
            pieces = self._edges[: len(lengths)].take(nodes, axis=1)
            path_scores = self._model.scores.take(pieces) + self.forward.take(
                nodes - lengths[:, None]
            )
            best = path_scores.argmax(axis=0), np.arange(len(nodes))
            self.forward[nodes], self._step[nodes] = path_scores[best], best[0] + 1
            path_scores[best] = -np.inf
            with np.errstate(invalid="ignore"):
                self.lead[nodes] = np.fmin(
                    self.lead[nodes - best[0] - 1],
                    self.forward[nodes] - path_scores.max(axis=0),
                )
            starts = starts[sizes > offset]
            sizes = sizes[sizes > offset]

        for start, size in zip(starts.tolist(), sizes.tolist()):
            for node in range(start + offset + 1, start + size + 1):
                candidates = [
                    (self.forward.item(node - length) + score, -length)
                    for length, _, score in self._into(node)
                ]
                (best, step), (second_best, _) = sorted(
                    [*candidates, (-np.inf, -1), (-np.inf, -1)], reverse=True
                )[:2]
                self.forward[node], self._step[node] = best, -step
                self.lead[node] = min(self.lead.item(node + step), best - second_best)

    def _into(self, node: int) -> list[tuple[int, int, float]]:
        """Return the incoming edges of ``node`` as (length, piece id, score) tuples."""
        pieces = enumerate(self._edges[:, node].tolist(), start=1)
        get_score = self._model.scores.item
        return [
            (length, piece, get_score(piece))
            for length, piece in pieces
            if piece != _NO_PIECE
        ]

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and piece count of each chunk's best path. Ties go to the shorter last piece."""
        on_path = np.zeros(len(self._step), bool)
        nodes = self.ends
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._step[nodes]
            nodes = nodes[self._step[nodes] > 0]
        nodes = np.flatnonzero(on_path)
        return self._edges[self._step[nodes] - 1, nodes], np.diff(
            np.searchsorted(nodes, self.ends), prepend=-1
        )

    def paths_by_score(self, chunks: range) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all paths through consecutive ``chunks``, best first, as (score gap to the best, piece ids per chunk).

        Runs A* backwards from the last node. The forward score is an exact heuristic, so a partial path's priority
        is the score of its best completion and the search never explores a dead end.
        """
        first_node = self.starts.item(chunks[0])
        last_node = self.ends.item(chunks[-1])
        forward = self.forward.item
        lifo_counter = count(0, -1)
        # Each entry is (score gap to the best path, tie-breaker, current node, linked list of the following pieces).
        heap = [(0.0, 0, last_node, None)]
        while heap:
            score_gap, _, node, suffix = heapq.heappop(heap)
            if node == first_node:
                yield score_gap, _split_path(suffix)
            elif self._step.item(node) == 0:
                heapq.heappush(
                    heap, (score_gap, next(lifo_counter), node - 1, (_NO_PIECE, suffix))
                )
            else:
                for length, piece, score in reversed(self._into(node)):
                    edge_cost = forward(node) - (forward(node - length) + score)
                    heapq.heappush(
                        heap,
                        (
                            score_gap + edge_cost,
                            next(lifo_counter),
                            node - length,
                            (piece, suffix),
                        ),
                    )


def _split_path(path: tuple | None) -> list[list[int]]:
    chunks: list[list[int]] = [[]]
    while path:
        piece, path = path
        if piece == _NO_PIECE:
            chunks.append([])
        else:
            chunks[-1].append(piece)
    return chunks

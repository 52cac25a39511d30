"""SentencePiece encoding as a cascade of weighted finite-state transducers.

1. The normaliser deterministically rewrites characters and escapes spaces.
2. The lexicon has one state per piece prefix. Each complete piece has an arc, weighted by its
   negated score, that emits its id and returns to the start state. Out-of-vocabulary characters
   take a higher-cost arc that emits their bytes, or the unknown id if there is no byte fallback.
3. For BPE models, a filter tracks the previous piece and accepts the next only if BPE would not
   merge across their boundary. The only accepted path is the BPE tokenization (Berglund and van der
   Merwe, "Formalizing BPE Tokenization", 2023). Unfiltered, the shortest path would not match BPE.

The cascade is composed with the input on the fly, and the ids come from the shortest path in the
tropical semiring: weights are summed along each path, and the minimum-cost path is selected.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable
from itertools import pairwise

from penumbra.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel

SPACE = "▁"
FALLBACK_PENALTY = 10.0
MAX_CACHE_ENTRIES = 2**19
MAX_CACHE_KEY_CHARS = 64


class Normaliser:
    """Applies longest-match rewrite rules, optionally removes extra spaces, and escapes spaces."""

    def __init__(self, model: PieceModel):
        trie_size = int.from_bytes(model.character_map[:4], "little")
        self._arcs = array("I", model.character_map[4 : 4 + trie_size])
        self._outputs = model.character_map[4 + trie_size :]
        self._prefix = SPACE * model.add_dummy_prefix
        self._tidy = model.remove_extra_spaces

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if self._arcs:
            text = self._rewrite(text.encode()).decode()
        if self._tidy:
            return (self._prefix + SPACE.join(filter(None, text.split(" ")))).rstrip(
                SPACE
            )
        return self._prefix + text.replace(" ", SPACE)

    def _rewrite(self, data: bytes) -> bytearray:
        """Apply the rules from a double-array trie whose arcs pack a label, flag and offset."""

        def decode_offset(arc: int) -> int:
            return arc >> 10 << (8 if arc & 512 else 0)

        result, start = bytearray(), 0
        while start < len(data):
            state = decode_offset(self._arcs[0])
            stop = start + 1
            output = data[start : start + 1]
            for pos in range(start, len(data)):
                arc = self._arcs[state ^ data[pos]]
                if arc & 0x800000FF != data[pos]:
                    break
                state ^= data[pos] ^ decode_offset(arc)
                if arc & 256:
                    offset = self._arcs[state] & 0x7FFFFFFF
                    stop = pos + 1
                    output = self._outputs[offset : self._outputs.index(0, offset)]
            result += output
            start = stop
        return result


class Encoder:
    """Encodes text with the transducer cascade, building states lazily and caching paths."""

    def __init__(self, model: PieceModel):
        scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._normalise = Normaliser(model)
        self._scores = scores
        self._prefixes = {
            text[:end] for text in scores for end in range(2, len(text) + 1)
        }
        self._fallback_score = min(scores.values(), default=0) - FALLBACK_PENALTY
        self._ids = {
            piece.text: piece_id for piece_id, piece in enumerate(model.pieces)
        }
        self._unknown = [piece.kind for piece in model.pieces].index(UNKNOWN)
        self._has_bytes = any(piece.kind == BYTE for piece in model.pieces)
        self._segments = _build_segment_pattern(list(scores)).findall

        is_valid_pair = (
            _MergeFilter(scores).admits if model.is_bpe else lambda *pair: True
        )
        self._may_follow = _BoundedCache(
            lambda piece: _BoundedCache(lambda prev: is_valid_pair(prev, piece))
        )
        self._states = _BoundedCache(self._state)
        self._outputs = _BoundedCache(self._output)
        self._paths = _BoundedCache(self._shortest_path)

    def encode(self, text: str) -> bytes:
        """Encode text as piece ids, packed as 32-bit integers."""
        return b"".join(
            map(self._paths.__getitem__, self._segments(self._normalise(text)))
        )

    def _state(self, prefix: str) -> tuple[_BoundedCache, list[tuple]]:
        """Build the lexicon state for a prefix, merged with the states of all its suffixes.

        Returns the transitions keyed by character, and one arc per piece that ends here. Each arc
        holds the piece's negative start offset, its cost, its text, and a lookup of whether it
        may follow a given previous piece.
        """

        def get_next_state(char: str) -> tuple[_BoundedCache, list[tuple]]:
            candidate = prefix + char
            while len(candidate) > 1 and candidate not in self._prefixes:
                candidate = candidate[1:]
            return self._states[candidate]

        suffixes = [prefix[start:] for start in range(len(prefix))]
        arcs = [
            (
                -len(suffix),
                -self._scores.get(suffix, self._fallback_score),
                suffix,
                self._may_follow[suffix],
            )
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        ]
        return _BoundedCache(get_next_state), arcs

    def _shortest_path(self, segment: str) -> bytes:
        """Run Viterbi decoding: track the best cost and last piece per position, then backtrack.

        One path per position is enough even with the BPE filter, which accepts at most one.
        """
        costs, pieces = [0.0], [""]
        transitions, _ = self._states[""]
        for char in segment:
            transitions, arcs = transitions[char]
            best_cost = math.inf
            for offset, cost, piece, may_follow in arcs:
                if may_follow[pieces[offset]] and costs[offset] + cost < best_cost:
                    best_cost = costs[offset] + cost
                    best_piece = piece
            costs.append(best_cost)
            pieces.append(best_piece)

        outputs = []
        end = len(segment)
        next_is_unknown = False
        while end:
            is_unknown = not (self._has_bytes or pieces[end] in self._scores)
            if not (is_unknown and next_is_unknown):
                outputs.append(self._outputs[pieces[end]])
            end = end - len(pieces[end])
            next_is_unknown = is_unknown
        return b"".join(outputs[::-1])

    def _output(self, piece: str) -> bytes:
        if piece in self._scores:
            return array("i", [self._ids[piece]]).tobytes()
        if self._has_bytes:
            return array(
                "i", [self._ids[f"<0x{byte:02X}>"] for byte in piece.encode()]
            ).tobytes()
        return array("i", [self._unknown]).tobytes()


class _MergeFilter:
    """Validates adjacent pieces against BPE merge order: highest score first, leftmost on ties."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._histories = _BoundedCache(self._history)

    def admits(self, prev: str, piece: str) -> bool:
        """Return whether BPE produces both pieces without merging across their boundary."""
        left = iter(self._histories[prev])
        right = iter(self._histories[piece])
        (left_score, _, tail), (right_score, head, _) = next(left), next(right)
        while True:
            boundary_score = (
                self._scores.get(tail + head, -math.inf) if tail else -math.inf
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return head == piece
            if left_score >= right_score:
                left_score, _, tail = next(left)
            else:
                right_score, head, _ = next(right)

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return the next merge score, first symbol and last symbol at each BPE step of a piece."""
        symbols, steps = list(piece) or [""], []
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            best_score = max(scores, default=-math.inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return steps
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


class _BoundedCache(dict):
    """A memoisation cache that is cleared when full and does not store overly long keys."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: str):
        value = self._function(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= MAX_CACHE_KEY_CHARS:
            self[key] = value
        return value


def _build_segment_pattern(pieces: list[str]) -> re.Pattern:
    """Build a regex that segments input at boundaries no piece can span.

    Every path passes through the lexicon's start state at these boundaries. They occur before a
    space that follows a non-space, and between punctuation and other characters. Punctuation here
    means a full stop and any character that shares a piece with it, directly or transitively.
    """
    char_sets = [set(piece.lstrip(SPACE)) for piece in pieces]
    punctuation = {"."}
    while (
        new_chars := set().union(
            *(chars for chars in char_sets if not punctuation.isdisjoint(chars))
        )
        - punctuation
    ):
        punctuation |= new_chars
    if any(SPACE in chars for chars in char_sets) or not {SPACE, *punctuation} <= set(
        pieces
    ):
        return re.compile(".+", re.DOTALL)
    char_class = re.escape("".join(sorted(punctuation)))
    return re.compile(f"{SPACE}*(?:[^{SPACE}{char_class}]+|[{char_class}]+)|{SPACE}+")

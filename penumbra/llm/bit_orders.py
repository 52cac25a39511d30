"""Bit permutations of 64-bit codes, such that similar codes share a prefix under at least one.

When split into s segments, two codes within Hamming distance d match on at least s - d segments
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Each combination of s - d
segments defines a permutation that moves them to the front as the key. More segments mean more
permutations to sort, but longer keys and therefore far fewer random key collisions.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import shiftleft, shiftrightunsigned

# Cost of sorting and indexing one code, measured in comparisons. Set to about a third of the true
# cost, so that longer keys are chosen before a few hundred codes share a key.
SORTING_COST = 128


class BitMove(NamedTuple):
    """A run of ``width`` bits, with its source and target offsets from the most significant bit."""

    width: int
    source: int
    target: int


class BitOrder(NamedTuple):
    """A bit permutation, which preserves Hamming distances."""

    key_bits: int
    moves: tuple[BitMove, ...]

    def apply(self, code: Column) -> Column:
        """Apply the permutation to a column of codes."""
        runs = (
            shiftleft(
                shiftrightunsigned(shiftleft(code, source), 64 - width),
                64 - width - target,
            )
            for width, source, target in self.moves
        )
        return reduce(lambda acc, run: acc.bitwiseOR(run), runs)

    def undo(self, codes: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to an array of unsigned codes."""
        runs = (
            codes << target >> 64 - width << 64 - width - source
            for width, source, target in self.moves
        )
        return reduce(np.bitwise_or, runs)


def build_bit_orders(max_distance: int, n_segments: int) -> list[BitOrder]:
    """Build permutations so any two codes within ``max_distance`` share a key in at least one."""
    if not 0 <= max_distance < n_segments <= 64:
        raise ValueError("expected 0 <= max_distance < segments <= 64")
    key_combinations = combinations(range(n_segments), n_segments - max_distance)
    return [
        _build_key_first_order([bit * n_segments // 64 in key for bit in range(64)])
        for key in key_combinations
    ]


def choose_segment_count(n_codes: int, max_distance: int) -> int:
    """Return the segment count that minimizes sorting and comparison cost for ``n_codes`` codes."""

    def estimate_cost(n_segments: int) -> float:
        codes_per_key = n_codes / 2 ** (64 * (1 - max_distance / n_segments))
        return math.comb(n_segments, max_distance) * (SORTING_COST + codes_per_key)

    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    return min(range(max_distance + 1, 65), key=estimate_cost)


def _build_key_first_order(key_mask: list[bool]) -> BitOrder:
    sources = sorted(range(64), key=lambda bit: not key_mask[bit])
    moves = []
    for shift, run in groupby(range(64), key=lambda target: sources[target] - target):
        targets = list(run)
        moves.append(BitMove(len(targets), targets[0] + shift, targets[0]))
    return BitOrder(sum(key_mask), tuple(moves))

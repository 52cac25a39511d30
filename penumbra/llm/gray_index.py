"""A hierarchical index over 64-bit codes for Hamming distance search.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Codes that are close in Gray order share most of their leading bits, even across
a carry. The index is a tree over that order. Each node stores the bits common to all codes in its
subtree, excluding those already stored by its ancestors. A search accumulates the Hamming distance
as it descends, and prunes a subtree as soon as the distance exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned

FANOUT = 4
MAX_OPEN_VISITS = 2**17


def gray_rank(code: Column) -> Column:
    """Return a code's position in the reflected Gray sequence: the prefix XOR of its bits."""
    shifts = (1, 2, 4, 8, 16, 32)
    return reduce(
        lambda rank, shift: rank.bitwiseXOR(shiftrightunsigned(rank, shift)),
        shifts,
        code,
    )


def common_bits_mask(codes: np.ndarray) -> np.uint64:
    """Return a mask of the bits that have the same value in all codes."""
    return np.bitwise_and.reduce(codes) | np.bitwise_and.reduce(~codes)


class GrayIndex:
    """Search tree over unsigned codes. The input must be non-empty and sorted in Gray order."""

    def __init__(self, codes: np.ndarray):
        ones, zeros = codes, ~codes
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ones) > 1:
            starts = np.arange(0, len(ones), FANOUT)
            parent_bits = [
                np.bitwise_and.reduceat(bits, starts) for bits in (ones, zeros)
            ]
            inherited_mask = np.repeat(parent_bits[0] | parent_bits[1], FANOUT)[
                : len(ones)
            ]
            self.levels.append((ones, (ones | zeros) & ~inherited_mask))
            ones, zeros = parent_bits
        self.levels.append((ones, ones | zeros))

    def search(
        self, queries: np.ndarray, radius: int, exact_match_mask: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query and code indices for all pairs within ``radius`` bits.

        Only pairs that match on every bit in ``exact_match_mask`` are included.
        """
        num_queries = len(queries)
        root_level = len(self.levels) - 1
        stack = [
            (
                root_level,
                np.arange(num_queries),
                np.zeros(num_queries, np.intp),
                np.zeros(num_queries, np.uint8),
            )
        ]
        while stack:
            level, query_ids, node_ids, distances = stack.pop()
            patterns, masks = self.levels[level]
            diff_bits = (queries[query_ids] ^ patterns[node_ids]) & masks[node_ids]
            distances = distances + np.bitwise_count(diff_bits)
            matches = np.flatnonzero(
                (distances <= radius) & (diff_bits & np.uint64(exact_match_mask) == 0)
            )
            if level == 0:
                yield query_ids[matches], node_ids[matches]
                continue
            children = (node_ids[matches, None] * FANOUT + np.arange(FANOUT)).ravel()
            in_bounds = children < len(self.levels[level - 1][0])
            children = children[in_bounds]
            parent_rows = np.repeat(matches, FANOUT)[in_bounds]
            for start in range(0, len(children), MAX_OPEN_VISITS):
                batch = slice(start, start + MAX_OPEN_VISITS)
                stack.append(
                    (
                        level - 1,
                        query_ids[parent_rows[batch]],
                        children[batch],
                        distances[parent_rows[batch]],
                    )
                )

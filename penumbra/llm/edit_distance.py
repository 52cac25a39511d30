"""Exact edit distance threshold check, with a fast path for near duplicates."""

from __future__ import annotations

import numpy as np

from penumbra.llm.texts import code_points

# After a mismatch, texts are realigned on a common substring of this length, within this range.
ANCHOR_CHARS = 10
ANCHOR_SEARCH_RANGE = 200


def is_within_edit_distance(left: str, right: str, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_distance``."""
    if abs(len(left) - len(right)) > max_distance:
        return False
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(left, right, 0, 0)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return (
        _greedy_edit_cost(left, right, max_distance) <= max_distance
        or edit_distance(left, right) <= max_distance
    )


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999).

    Each column of the distance matrix is stored as two bit vectors, which mark the rows with a
    vertical delta of +1 and -1 respectively.
    """
    codepoints = code_points(left)
    row_mask = (1 << len(left)) - 1
    match_masks = {
        symbol: int.from_bytes(
            np.packbits(codepoints == ord(symbol), bitorder="little"), "little"
        )
        for symbol in set(right)
    }
    vert_pos, vert_neg = row_mask, 0
    for char in right:
        match_or_neg = match_masks[char] | vert_neg
        diag_zero = (
            (match_or_neg & vert_pos) + vert_pos ^ vert_pos | match_or_neg
        ) & row_mask
        horiz_pos = (vert_neg | (diag_zero | vert_pos) ^ row_mask) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | (diag_zero | horiz_pos) ^ row_mask) & row_mask
        vert_neg = horiz_pos & diag_zero
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def _greedy_edit_cost(left: str, right: str, max_distance: int) -> int:
    """Return an upper bound on the edit distance: the cost of replacing the text between anchors.

    Stops early and returns a partial cost once it exceeds ``max_distance``.
    """
    left_pos = right_pos = cost = 0
    while cost <= max_distance:
        match_length = _common_prefix_length(left, right, left_pos, right_pos)
        left_pos = left_pos + match_length
        right_pos = right_pos + match_length
        for offset in range(
            0, min(len(left) - left_pos - ANCHOR_CHARS, max_distance - cost), 3
        ):
            anchor = left[left_pos + offset : left_pos + offset + ANCHOR_CHARS]
            start = right_pos + max(offset - ANCHOR_SEARCH_RANGE, 0)
            if (
                anchor_pos := right.find(
                    anchor, start, right_pos + offset + ANCHOR_SEARCH_RANGE
                )
            ) >= 0:
                left_pos, right_pos, cost = (
                    left_pos + offset,
                    anchor_pos,
                    cost + max(offset, anchor_pos - right_pos),
                )
                break
        else:
            return cost + max(len(left) - left_pos, len(right) - right_pos)
    return cost


def _common_prefix_length(left: str, right: str, left_pos: int, right_pos: int) -> int:
    """Return the length of the common prefix from the given positions, using galloping search."""
    length = 0
    stride = 16
    max_length = min(len(left) - left_pos, len(right) - right_pos)
    while stride := min(stride, max_length - length):
        if left.startswith(
            right[right_pos + length : right_pos + length + stride], left_pos + length
        ):
            length, stride = length + stride, 2 * stride
        else:
            stride //= 2
    return length

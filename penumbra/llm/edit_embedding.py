"""Text fingerprints that embed edit distance into Hamming distance (CGK embedding).

Based on Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for Embedding and Computing Edit
Distance in the Low Distance Regime" (2016). At each step, a random walk over a text emits the
current character, then advances or stays according to a random bit determined by the step and that
character. All texts share the random bits, so two walks misaligned by an insertion tend to realign.

A fingerprint samples the output of a few such walks. Each slot assigns every step a fixed random
priority and keeps the highest-priority step that the walk reaches. All parts of a text are therefore
sampled uniformly, and fingerprints can be compared slot by slot regardless of text length.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from penumbra.functions.expressions import ColumnOrName
from penumbra.llm.texts import code_points, splitmix64, make_text_udf

NUM_WALKS = 4
NUM_SLOTS = 128
# Each character is encoded as one byte. This end-of-text sentinel stops a walk from advancing.
END = 255
RANDOM_BITS_PERIOD = 2**12
STEPS_PER_CHUNK = 2**7
BATCH_BYTES = 2**25
# Small enough for the positions being read across a batch to stay in the CPU cache.
TEXTS_PER_BATCH = 768


def fingerprint(text: ColumnOrName, seed: int = 42) -> Column:
    """Return a ``NUM_SLOTS``-byte fingerprint that depends only on the text and the seed.

    The fingerprint of an empty text is all zeros.
    """
    return make_text_udf(partial(embed, seed=seed), "binary", BATCH_BYTES)(text)


def fingerprint_similarity(left_col: ColumnOrName, right_col: ColumnOrName) -> Column:
    """Return the fraction of slots on which two fingerprints match.

    This is 1 for identical texts, about 0.5 if they share their first half, and near 0 for
    unrelated texts.
    """

    def compute_match_ratio(left: pa.Array, right: pa.Array) -> pa.Array:
        left_slots, right_slots = (
            np.frombuffer(
                b"".join(fingerprints.fill_null(bytes(NUM_SLOTS)).to_pylist()), np.uint8
            )
            for fingerprints in (left, right)
        )
        return pa.array((left_slots == right_slots).reshape(-1, NUM_SLOTS).mean(axis=1))

    return arrow_udf(compute_match_ratio, "double")(left_col, right_col)


def embed(texts: list[str], seed: int) -> pa.Array:
    """Compute the fingerprint of each text, batching texts of similar length together."""
    random_bits = _generate_random_bits(seed)
    schedule = _SampleSchedule(seed)
    length_order = np.argsort([-len(text) for text in texts])
    slots = np.zeros((len(texts), NUM_SLOTS), np.uint8)
    for batch_indices in np.split(
        length_order, range(TEXTS_PER_BATCH, len(texts), TEXTS_PER_BATCH)
    ):
        slots[batch_indices] = _run_random_walks(
            [texts[index] for index in batch_indices], random_bits, schedule
        )
    return pa.array([row.tobytes() for row in slots], pa.binary())


def _run_random_walks(
    texts: list[str], random_bits: np.ndarray, schedule: _SampleSchedule
) -> np.ndarray:
    """Advance all walks one chunk of steps at a time, sampling their output into slots."""
    symbols = np.concatenate([_encode_symbols(text) for text in texts])
    positions = np.repeat(
        np.cumsum([0, *(len(text) + 1 for text in texts[:-1])]), NUM_WALKS
    )
    active = np.arange(len(texts))
    slots = np.zeros((len(texts), NUM_SLOTS), np.uint8)
    chunk_start = 0
    while len(active):
        walk_offsets = np.tile(np.arange(NUM_WALKS) * (END + 1), len(active))
        emitted = []
        for step_bits in random_bits[chunk_start % RANDOM_BITS_PERIOD :][
            :STEPS_PER_CHUNK
        ]:
            emitted.append(symbols.take(positions))
            positions += step_bits.take(walk_offsets + emitted[-1])
        for step, slot, codes in schedule.on_stretch(chunk_start):
            sampled = emitted[step - chunk_start][
                slot * NUM_WALKS // NUM_SLOTS :: NUM_WALKS
            ]
            slots[active[sampled != END], slot] = codes[sampled[sampled != END]]
        unfinished = (emitted[-1] != END).reshape(-1, NUM_WALKS).any(axis=1)
        active = active[unfinished]
        positions = positions[np.repeat(unfinished, NUM_WALKS)]
        chunk_start += STEPS_PER_CHUNK
    return slots


class _SampleSchedule:
    """Reservoir sampling schedule: the steps at which each slot reaches a new highest priority.

    After such a step s, the next is ``(s + 1) / u`` for a uniform u, so updates are rare.
    """

    def __init__(self, seed: int):
        self._seed = seed
        self._due = [(0, slot) for slot in range(NUM_SLOTS)]
        self._by_stretch = defaultdict(list)

    def on_stretch(self, chunk_start: int) -> list[tuple[int, int, np.ndarray]]:
        """Return the ``(step, slot, codes)`` updates for a chunk, in step order.

        ``codes`` maps every symbol to a non-zero code.
        """
        while self._due[0][0] < chunk_start + STEPS_PER_CHUNK:
            step, slot = self._due[0]
            random_values = _random_uint64(
                END + 1, self._seed, 1 + step * NUM_SLOTS + slot
            )
            heapq.heapreplace(
                self._due, ((step + 1) * 2**64 // (int(random_values[END]) + 1), slot)
            )
            codes = (random_values % np.uint64(255)).astype(np.uint8) + 1
            self._by_stretch[step // STEPS_PER_CHUNK].append((step, slot, codes))
        return self._by_stretch.get(chunk_start // STEPS_PER_CHUNK, [])


def _encode_symbols(text: str) -> np.ndarray:
    """Encode each character as one byte and append ``END``. Non-ASCII characters map to 128-254."""
    codepoints = code_points(text)
    symbols = np.full(len(codepoints) + 1, END, np.uint8)
    symbols[:-1] = codepoints
    non_ascii = np.flatnonzero(codepoints >= 128)
    symbols[non_ascii] = 128 + codepoints[non_ascii] % (END - 128)
    return symbols


def _generate_random_bits(seed: int) -> np.ndarray:
    """Return the bits that decide whether to advance: a row per step, a column per (walk, symbol)."""
    random_bytes = _random_uint64(RANDOM_BITS_PERIOD * (END + 1) // 8, seed, 0).view(
        np.uint8
    )
    random_bytes = random_bytes.reshape(RANDOM_BITS_PERIOD, END + 1)
    random_bytes[:, END] = 0
    return np.hstack([random_bytes >> walk & 1 for walk in range(NUM_WALKS)])


def _random_uint64(count: int, seed: int, stream: int) -> np.ndarray:
    initial_state = splitmix64(
        splitmix64(np.array([seed % 2**64], np.uint64)) + np.uint64(stream)
    )
    return splitmix64(initial_state + np.arange(count, dtype=np.uint64))

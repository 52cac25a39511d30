"""Helpers for text columns and for processing text in size-bounded batches within tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    replace,
)

from penumbra.functions.expressions import ColumnOrName, as_column

# Word delimiters, matching those used by Python's bytes.split().
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

MAX_BATCH_ROWS = 2**13
# Python workers retain the memory allocated for their largest batch, which adds up in long jobs.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def text_or_empty(text: ColumnOrName) -> Column:
    """Return the text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def count_words(text: ColumnOrName) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return regexp_count(text_or_empty(text), lit(WORD)).cast("long")


def without_white_space(text: Column) -> Column:
    """Remove all ``WHITE_SPACE`` characters from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def make_text_udf(
    batch_func: Callable[[list[str]], pa.Array],
    result_type: str,
    batch_bytes: int = 2**20,
) -> Callable[[ColumnOrName], Column]:
    """Create an Arrow UDF from a function that maps a list of texts to one result per text.

    ``batch_func`` receives about ``batch_bytes`` of text per call, which bounds task memory.
    """

    def apply(texts: pa.Array) -> pa.Array:
        slices = batch_slices(texts, batch_bytes)
        return pa.concat_arrays(
            [batch_func(texts[row_slice].to_pylist()) for row_slice in slices]
        )

    udf = arrow_udf(apply, result_type)
    return lambda text: udf(text_or_empty(text))


def batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield slices of at most ``batch_bytes`` of text. An oversized text gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts), dtype=np.int64)])
    start = 0
    while start < len(texts):
        stop = (
            int(np.searchsorted(offsets, offsets[start] + batch_bytes, side="right"))
            - 1
        )
        stop = min(max(stop, start + 1), start + MAX_BATCH_ROWS)
        yield slice(start, stop)
        start = stop


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text as a uint32 array."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values

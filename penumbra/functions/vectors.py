"""Checks and arithmetic for ``array<double>`` columns."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_remove,
    array_size,
    coalesce,
    format_string,
    lit,
    raise_error,
    sqrt,
    transform,
    when,
    zip_with,
)

from penumbra.functions.expressions import ColumnOrName, as_column


def length(vector: ColumnOrName) -> Column:
    """Return the number of elements, including nulls, or 0 for a null vector."""
    return coalesce(array_size(vector), lit(0))


def has_null(vector: ColumnOrName) -> Column:
    """Check whether any element is null."""
    # When the value is absent, array_contains returns null instead of false if any element is null.
    contains_result = array_contains(array_remove(vector, 0.0), 0.0)
    return as_column(vector).isNotNull() & contains_result.isNull()


def known_part_is_finite(vector: ColumnOrName) -> Column:
    """Check that there is at least one non-null element and all non-null elements are finite."""
    # Spark orders NaN above infinity, so the check on the maximum also detects NaN.
    is_bounded = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    return coalesce(is_bounded, lit(False))


def is_usable(vector: ColumnOrName) -> Column:
    """Check whether the vector is non-null and non-empty, with only non-null, finite elements."""
    no_null_or_nan = array_contains(vector, math.nan).eqNullSafe(False)
    return no_null_or_nan & known_part_is_finite(vector)


def invalid_reason(vector: ColumnOrName, dim: Column | int) -> Column:
    """Validate a vector as a point with ``dim`` features and return the first failure, or null.

    The reasons, in order, are ``empty``, ``dimension``, ``bad_token`` (a null element, as produced
    by a malformed text field) and ``non_finite``.
    """
    size = length(vector)
    return (
        when(size == 0, "empty")
        .when(size != dim, "dimension")
        .when(is_usable(vector), None)
        .when(has_null(vector), "bad_token")
        .otherwise("non_finite")
    )


def pair_invalid_reason(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return why two vectors are incompatible (``unusable`` or ``dimension``), otherwise null."""
    return when(~(is_usable(left) & is_usable(right)), "unusable").when(
        length(left) != length(right), "dimension"
    )


def add(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add vectors element-wise. Unequal lengths fail the query; nothing is padded or truncated."""
    return _combine_elementwise(left, right, lambda a, b: a + b)


def scale(vector: ColumnOrName, factor: ColumnOrName | float) -> Column:
    """Multiply the vector by a constant or a column."""
    return transform(vector, lambda x: x * as_column(factor))


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product. Unequal lengths fail the query."""
    return total(_combine_elementwise(left, right, lambda a, b: a * b))


def distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Euclidean distance. Unequal lengths fail the query."""
    return sqrt(
        total(_combine_elementwise(left, right, lambda a, b: (a - b) * (a - b)))
    )


def total(vector: ColumnOrName) -> Column:
    """Sum the elements of the vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def as_columns(vector: ColumnOrName, dim: int, prefix: str = "f") -> list[Column]:
    """Expand the vector into one column per element, named ``f0``, ``f1`` and so on."""
    return [as_column(vector)[index].alias(f"{prefix}{index}") for index in range(dim)]


def _combine_elementwise(
    left: ColumnOrName, right: ColumnOrName, combine: Callable
) -> Column:
    sizes = array_size(left), array_size(right)
    error_message = format_string("cannot combine vectors of lengths %d and %d", *sizes)
    return when(sizes[0] != sizes[1], raise_error(error_message)).otherwise(
        zip_with(left, right, combine)
    )

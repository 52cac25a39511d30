"""Text serialization of points: splitting lines, parsing numeric fields and formatting vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_size,
    btrim,
    coalesce,
    lit,
    reverse,
    split,
    transform,
    try_element_at,
    when,
)

from penumbra.functions import vectors
from penumbra.functions.expressions import ColumnOrName, as_column, is_finite

# Line format: the default separator, placeholder words for missing values, and the non-finite
# literals that Java accepts.
DEFAULT_SEPARATOR = ","
WORD = r"\A[a-zA-Z]+\.?\z"
NON_FINITE_NUMBER = r"\A[\x00-\x20]*[+-]?(NaN|Infinity)[\x00-\x20]*\z"


def split_fields(
    line: ColumnOrName, separator: Column | str = DEFAULT_SEPARATOR
) -> Column:
    """Split a line on a Java regular expression, given as a string or as a column.

    Leading and inner empty fields are kept and trailing ones are dropped, so a line containing
    only separators has no fields. An empty line has one empty field.
    """
    fields = split(line, lit(separator))
    last_non_empty = try_element_at(array_remove(fields, ""), lit(-1))
    n_fields = array_size(fields) - array_position(reverse(fields), last_non_empty) + 1
    return F.slice(fields, 1, coalesce(n_fields, (as_column(line) == "").cast("int")))


def is_word(field: Column) -> Column:
    """Check whether a field is a word such as ``NA`` or ``approx.``."""
    # Digits and signs sort before "A", so ordinary numbers short-circuit the regex match.
    return (field >= "A") & field.rlike(WORD)


def is_zero_filled(field: Column) -> Column:
    """Check whether a field is empty or a word, and is therefore parsed as 0."""
    return (field == "") | is_word(field)


def parse_field(field: Column) -> Column:
    """Parse a field as a double: 0 if it is empty or a word, null if Java cannot parse it."""
    # Spark's cast accepts a few more literals than Java's parser, such as "-inf". All contain an n.
    contains_n = field.contains("n") | field.contains("N")
    return (
        when(is_zero_filled(field), 0.0)
        .when(contains_n & ~field.rlike(NON_FINITE_NUMBER), None)
        .otherwise(field.try_cast("double"))
    )


def parse_fields(fields: ColumnOrName) -> Column:
    """Parse an array of text fields into a feature vector, with null for each malformed field."""
    return transform(fields, parse_field)


def parse_numbers(fields: ColumnOrName) -> Column:
    """Parse fields with a fast path that matches :func:`parse_fields` if all results are finite."""
    no_placeholders = (array_min(fields) != "") & (array_max(fields) < "A")
    return when(no_placeholders, as_column(fields).try_cast("array<double>"))


def classify_field(field: Column, parsed: Column) -> Column:
    """Classify a :func:`parse_field` result as empty, word, number, non_finite or bad."""
    return (
        when(field == "", "empty")
        .when(is_word(field), "word")
        .when(is_finite(parsed), "number")
        .when(parsed.isNotNull(), "non_finite")
        .otherwise("bad")
    )


def format_vector(vector: ColumnOrName) -> Column:
    """Format a vector as a line like ``1.0,-2.5,1.0E7`` that round-trips exactly.

    Returns null if the vector is null, is empty or contains a null.
    """
    is_complete = (vectors.length(vector) > 0) & ~vectors.has_null(vector)
    return when(is_complete, array_join(as_column(vector).cast("array<string>"), ","))


def format_memberships(memberships: ColumnOrName) -> Column:
    """Format a point's memberships as a line like ``[0.25, 0.75]``."""
    return as_column(memberships).cast("string")


def parse_memberships(line: ColumnOrName) -> Column:
    """Parse a line produced by :func:`format_memberships` into an array of doubles."""
    return split(btrim(line, lit("[]")), ",").cast("array<double>")

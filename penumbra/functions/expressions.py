"""Small helpers for writing column expressions."""

from __future__ import annotations

import json
import math

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, from_json, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def double_sql(value: float) -> str:
    """Return a SQL expression that evaluates to exactly this double."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def double_array(values: ArrayLike) -> Column:
    """Build an array literal of doubles with the same nesting depth as ``values``."""
    array = np.asarray(values, dtype=float)
    array_type = "array<" * array.ndim + "double" + ">" * array.ndim
    # Spark constant-folds this to one literal, much faster than parsing an expression per element.
    return from_json(lit(json.dumps(array.tolist())), array_type)


def is_finite(value: ColumnOrName) -> Column:
    """Return true for a finite number and false for null, NaN or infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression wherever the
    filter references it. It does not do so for generator output. Filters on other columns are
    still pushed down to the scan.
    """
    return df.withColumn(name, value).withColumn(name, explode(F.array(name)))


def uniform(*keys: str | int) -> Column:
    """Return a pseudo-random double in [0, 1) determined by ``keys`` (column names and integers).

    Unlike ``rand``, the result is deterministic across partitionings and task retries.
    """
    return expr(uniform_sql(*keys))


def uniform_sql(*keys: str | int) -> str:
    """Return the SQL expression for :func:`uniform`."""
    hash_args = ", ".join(
        f"`{key}`" if isinstance(key, str) else f"{key}L" for key in keys
    )
    return f"(shiftrightunsigned(xxhash64({hash_args}), 11) * {double_sql(2.0**-53)})"

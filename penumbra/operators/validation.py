"""Schema and row-level validation of clustering input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit, min_by
from pyspark.sql.types import ArrayType, IntegralType, NumericType

from penumbra.functions import vectors


class NoPointsError(ValueError):
    """Raised when the input has no valid points to cluster."""

    def __init__(self, message: str = "the input has no valid point") -> None:
        super().__init__(message)


def check_schema(points: DataFrame, added: Sequence[str] = ()) -> None:
    """Raise unless the schema has an integer ``point_id`` and a numeric array ``features``.

    Args:
        added: Output columns the job will add, which must not already exist in the input.
    """
    check_column_conflicts(points, added)
    types = {field.name: field.dataType for field in points.schema}
    features_type = types.get("features")
    if not (
        isinstance(features_type, ArrayType)
        and isinstance(features_type.elementType, NumericType)
    ):
        raise TypeError(
            f"features must be an array of numbers in {points.schema.simpleString()}"
        )
    if not isinstance(types.get("point_id"), IntegralType):
        raise TypeError(
            f"point_id must be an integer column in {points.schema.simpleString()}"
        )


def check_column_conflicts(points: DataFrame, added: Sequence[str]) -> None:
    """Raise if any column in ``added`` (given in lowercase) would overwrite an input column."""
    if conflicts := [name for name in points.columns if name.lower() in added]:
        raise ValueError(
            f"rename the input's {', '.join(conflicts)}, which the result would replace"
        )


def infer_dim(points: DataFrame) -> int | None:
    """Return the length of the first non-empty vector by ``point_id``, or None if there is none."""
    size = vectors.length("features")
    return points.filter(size > 0).agg(min_by(size, "point_id")).first()[0]


def valid_points(
    points: DataFrame, dim: int, *, allow_missing: bool = False
) -> DataFrame:
    """Keep the rows with exactly ``dim`` features, all of them non-null and finite.

    With ``allow_missing``, features may be null as long as at least one is non-null.
    """
    is_valid = vectors.known_part_is_finite if allow_missing else vectors.is_usable
    if points.schema["features"].dataType.simpleString() != "array<double>":
        points = points.withColumn("features", col("features").cast("array<double>"))
    return points.filter((array_size("features") == dim) & is_valid("features"))


def invalid_points(points: DataFrame, dim: int) -> DataFrame:
    """Return the rows rejected by :func:`valid_points`, each with its ``reason``."""
    check_column_conflicts(points, ["reason"])
    return points.withColumn("reason", vectors.invalid_reason("features", dim)).dropna(
        subset="reason"
    )


def validate_points(
    points: DataFrame, dim: int | None = None, *, strict: bool = False
) -> DataFrame:
    """Annotate every row with ``expected_dims``, ``n_dims`` and ``error`` (null if valid).

    Args:
        dim: The expected number of features. Defaults to the result of :func:`infer_dim`.
        strict: Raise if any row has an error, or if there are no rows.
    """
    expected_dims = lit(infer_dim(points) if dim is None else dim).cast("int")
    annotated = points.withColumns(
        {
            "expected_dims": expected_dims,
            "n_dims": vectors.length("features"),
            "error": vectors.invalid_reason("features", expected_dims),
        }
    )
    if strict:
        counts = dict(annotated.groupBy("error").count().collect())
        errors = sorted(f"{error}: {count}" for error, count in counts.items() if error)
        if errors:
            raise ValueError(f"the input has invalid points ({', '.join(errors)})")
        if not counts:
            raise NoPointsError()
    return annotated

"""Preprocessing plans that parse, validate, correct and export vectors before clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, posexplode, when

from penumbra.functions import text
from penumbra.functions.expressions import is_finite
from penumbra.operators import preparation, profiles, validation
from penumbra.plans.common import (
    STANDARD_FCM_SETTINGS,
    coordinates,
    read_points_and_centers,
)
from penumbra.runtime.joins import find_hot_keys, lookup_join, salted_join
from penumbra.runtime.storage import unique_path, write_split_tables
from penumbra.sources import synthetic
from penumbra.sources.tables import READING_DIM, read_table
from penumbra.sources.text import with_fields


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the imported lines on each file's delimiter and return one row per field."""
    lines = with_fields(read_table(spark, data_dir, "import_lines"), col("sep_pattern"))
    return lines.select("line_id", posexplode("fields").alias("field_no", "token"))


def coerce_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each field in ``point_lines`` and coerce it to a finite number, or null."""
    return (
        with_fields(read_table(spark, data_dir, "point_lines"))
        .select("line_id", posexplode("fields").alias("field_no", "token"))
        .withColumn("parsed", text.parse_field(col("token")))
        .withColumn("kind", text.classify_field(col("token"), col("parsed")))
        .withColumn("feature", when(is_finite("parsed"), col("parsed")))
        .drop("token", "parsed")
    )


def validate_points(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each stored point with its validation error, if any; ``strict`` fails on any error."""
    validated = validation.validate_points(
        read_table(spark, data_dir, "points"), strict=strict
    )
    return validated.select("point_id", "expected_dims", "n_dims", "error")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature of the stored points: missing values, zeros and summary statistics."""
    return profiles.feature_profile(read_table(spark, data_dir, "points"), READING_DIM)


def random_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one uniformly random point per stored point, with 4 coordinates in [-5, 5)."""
    n_points = read_table(spark, data_dir, "points").count()
    return coordinates(
        synthetic.random_points(spark, n_points, 4, low=-5, high=5), "features"
    )


def format_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored point as a comma-separated line."""
    line = text.format_vector("features").alias("line_text")
    return read_table(spark, data_dir, "points").select("point_id", line)


def add_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add each source's correction vector to its points.

    A single join populates two tables: ``sums`` for corrected points, ``quarantine`` for failures.
    """
    points = read_table(spark, data_dir, "points").select(
        "point_id", "source_id", "features"
    )
    sources = read_table(spark, data_dir, "point_sources")
    corrections = sources.selectExpr("source_id", "correction", "true AS known_source")
    joined = lookup_join(
        points, corrections, "source_id", spread_by="point_id", how="left"
    )
    reason = when(col("known_source"), col("error")).otherwise("unknown_source")
    results = preparation.add_vectors(joined, "features", "correction").select(
        "point_id",
        "source_id",
        coalesce("sum", "features").alias("features"),
        when(reason.isNotNull(), col("correction")).alias("correction"),
        reason.alias("reason"),
    )
    out_dir = out_dir or unique_path(spark, "vectors")
    target_table = when(col("reason").isNull(), "sums").otherwise("quarantine")
    write_split_tables(results, out_dir, target_table, ["sums", "quarantine"])
    sums = spark.read.schema(results.schema).parquet(f"{out_dir}/sums")
    return coordinates(sums.select("point_id", "features"), "features")


def scale_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Multiply each point by its weight, and quarantine the points that cannot be scaled."""
    points = read_table(spark, data_dir, "points").select(
        "point_id", "weight", "features"
    )
    scaled = preparation.scale_vectors(points, "features", "weight")
    failed = (
        scaled.filter("error IS NOT NULL")
        .drop("product")
        .withColumnRenamed("error", "reason")
    )
    failed.write.parquet(f"{out_dir or unique_path(spark, 'vectors')}/quarantine")
    return coordinates(
        scaled.filter("error IS NULL").select("point_id", "product"), "product"
    )


def vector_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each updated vector and the stored point it replaces."""
    changes = read_table(spark, data_dir, "point_changes").filter("NOT is_delete")
    stored_points = read_table(spark, data_dir, "points").selectExpr(
        "point_id", "features AS stored"
    )
    deduplicated = changes.select("change_id", "point_id", "features").distinct()
    hot_keys = find_hot_keys(changes, "point_id")
    joined = salted_join(
        deduplicated, stored_points, "point_id", hot_keys, spread_by="change_id"
    )
    distances = preparation.vector_distances(joined, "features", "stored")
    return distances.select("change_id", "point_id", "distance", "error")


def impute_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the stored points' missing features with a weighted average of the live centers."""
    points, centers = read_points_and_centers(spark, data_dir, "live")
    imputed = preparation.impute_missing(points, centers, STANDARD_FCM_SETTINGS)
    return imputed.select("point_id", "dim", "n_known", "imputed")

"""Plans that use manual labels for cluster evaluation, semi-supervised fits and classification."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from penumbra.operators import agreement, supervised
from penumbra.plans.common import STANDARD_FCM_SETTINGS
from penumbra.runtime.frames import cached
from penumbra.runtime.storage import checkpoint, unique_path, publishing
from penumbra.settings import Settings
from penumbra.sources.tables import READING_DIM, read_center_set, read_table


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the live clusters and the manual labels."""
    centers = read_center_set(spark, data_dir, "live")
    return agreement.label_agreement(
        _read_points_with_classes(spark, data_dir), centers
    )


def fit_semi_supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a semi-supervised model and assign a class to every unlabeled point."""
    points_with_classes = _read_points_with_classes(spark, data_dir).select(
        "point_id", "class_name", "features"
    )
    with cached(points_with_classes) as points:
        classes, model = supervised.fit_semi_supervised(
            points, READING_DIM, STANDARD_FCM_SETTINGS
        )
        predictions = supervised.propagate_classes(points, classes, model)
        return checkpoint(predictions.select("point_id", "class_name", "membership"))


def classify_by_memberships(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2025, 3, 24),
) -> DataFrame:
    """Train on points observed before ``cutoff`` and predict classes for those on or after it.

    Writes the ``classifier``, the ``predictions`` and their ``accuracy`` on labeled points.
    """
    points = _read_points_with_classes(spark, data_dir)
    before_cutoff = col("observed_at") < lit(cutoff).cast("timestamp_ntz")
    settings = Settings(fuzziness=1.5)
    with cached(
        points.filter(before_cutoff).select("class_name", "features")
    ) as training_points:
        classifier = supervised.MembershipClassifier.train(
            training_points, READING_DIM, settings
        )
    columns = ["point_id", "class_name", "predicted_class", "confidence"]
    predictions = classifier.predict(points.filter(~before_cutoff)).select(columns)

    out_dir = out_dir or unique_path(spark, "classifier")
    reader = spark.read.schema(predictions.schema)
    with publishing(spark, out_dir) as staging_dir:
        classifier.table(spark).coalesce(1).write.parquet(f"{staging_dir}/classifier")
        predictions.write.parquet(f"{staging_dir}/predictions")
        accuracy = supervised.accuracy_report(
            reader.parquet(f"{staging_dir}/predictions")
        )
        accuracy.write.parquet(f"{staging_dir}/accuracy")
    return reader.parquet(f"{out_dir}/predictions").withColumnRenamed(
        "class_name", "known_class"
    )


def _read_points_with_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "point_labels")
    return supervised.with_classes(read_table(spark, data_dir, "points"), labels)

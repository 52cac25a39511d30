"""Semi-supervised clustering and classification from manually labeled points."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    transform,
)

from penumbra.functions import kernels, vectors
from penumbra.functions.expressions import double_array, with_column_no_pushdown
from penumbra.model import Model
from penumbra.operators.blocks import Block, Statistic, packed
from penumbra.operators.noise import sums_beside_noise
from penumbra.operators.scoring import assign_clusters, score
from penumbra.operators.training import iteration_statistic
from penumbra.operators.validation import NoPointsError, valid_points
from penumbra.runtime.frames import collect_bounded, create_small_dataframe
from penumbra.settings import Settings

MAX_CLASSES = 1000
# Total weight of the labeled points in classifier training, as a multiple of the total point count.
LABELED_POINT_WEIGHT = 1.0
# Noise distance, as a multiple of the labeled points' mean distance to the nearest class mean.
NOISE_DISTANCE_FACTOR = 2.0
LABELED_COLUMNS = ("labeled_features", "known_label")


def point_classes(labels: DataFrame) -> DataFrame:
    """Deduplicate ``(point_id, class_name)`` labels, dropping points with conflicting labels."""
    return (
        labels.dropna(subset="class_name")
        .groupBy("point_id")
        .agg(
            F.min("class_name").alias("class_name"),
            F.max("class_name").alias("last_name"),
        )
        .filter("class_name = last_name")
        .drop("last_name")
    )


def with_classes(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each point's ``class_name``, which is null if its labels are missing or conflicting."""
    return points.join(point_classes(labels), "point_id", "left")


def fit_semi_supervised(
    points: DataFrame, dim: int, settings: Settings = Settings()
) -> tuple[list[str], Model]:
    """Fit one cluster per ``class_name``, initialized at the class means.

    A labeled point has full membership in its class's cluster, so its contribution to the weighted
    sums is constant across iterations and is computed once. Returns the class names in cluster
    order (sorted by name) and the model.
    """
    classes, labeled_sums = _class_sums(points, dim)
    model = Model(labeled_sums[:, :-1] / labeled_sums[:, -1:], settings)
    with packed(
        points.filter("class_name IS NULL"), dim, n_centers=len(classes)
    ) as blocks:
        while not model.finished:
            model = model.advanced(
                blocks.total(iteration_statistic(blocks, model)) + labeled_sums
            )
    return classes, model


def propagate_classes(points: DataFrame, classes: list[str], model: Model) -> DataFrame:
    """Return the unlabeled points with their cluster's ``class_name`` and their ``membership``."""
    assigned = assign_clusters(
        points.filter("class_name IS NULL"), model.centers, model.settings
    )
    return assigned.withColumn("class_name", lit(classes)[col("cluster_id")]).drop(
        "cluster_id"
    )


@dataclass(frozen=True, eq=False)
class MembershipClassifier:
    """Predicts a point's class from its memberships and each cluster's class distribution.

    Attributes:
        classes: The class names, sorted.
        centers: The cluster centers.
        shares: Each class's fraction of a cluster's labeled weight, indexed by cluster and class.
    """

    classes: list[str]
    centers: np.ndarray
    shares: np.ndarray
    settings: Settings

    @classmethod
    def train(
        cls, points: DataFrame, dim: int, settings: Settings
    ) -> MembershipClassifier:
        """Train a classifier on points that are partially labeled with ``class_name``.

        Clusters are initialized at the class means and fitted to all points. Two mechanisms stop
        unlabeled points from making a cluster drift from its class: the labeled sums are added to
        every update, with a weight independent of the label count, and a noise cluster absorbs
        points far from every class. The class shares are then computed from the labeled points.
        """
        classes, sums = _class_sums(points, dim)
        model = Model(sums[:, :-1] / sums[:, -1:], settings)
        n_labeled = sums[:, -1].sum()
        label = coalesce(array_position(lit(classes), col("class_name")), lit(0)) - 1
        with packed(points.withColumn("label", label), dim, "label") as blocks:
            labeled = blocks.with_columns(_select_labeled)
            total_distance = labeled.total(
                Statistic(_summed_distance, model.centers, LABELED_COLUMNS)
            ).item()
            kernel = partial(
                sums_beside_noise,
                noise_distance=NOISE_DISTANCE_FACTOR * total_distance / n_labeled,
            )
            labeled_sums = sums * (LABELED_POINT_WEIGHT * blocks.n_points / n_labeled)
            while not model.finished:
                weighted_sums = blocks.total(
                    iteration_statistic(blocks, model, kernel=kernel)
                )
                model = model.advanced(weighted_sums + labeled_sums)
            weights_kernel = partial(_class_weights, settings=settings)
            weights = labeled.total(
                Statistic(weights_kernel, model.centers, LABELED_COLUMNS)
            )
        return cls(classes, model.centers, _normalize_rows(weights), settings)

    def predict(self, points: DataFrame) -> DataFrame:
        """Add each valid point's ``predicted_class``, and a ``confidence`` from 0 to 1."""
        votes = transform(
            double_array(self.shares.T), lambda s: vectors.dot("memberships", s)
        )
        max_vote = array_max("_votes")
        class_index = array_position("_votes", max_vote) - 1
        scored = score(points, self.centers, self.settings, columns=["memberships"])
        return (
            with_column_no_pushdown(scored, "_votes", votes)
            .withColumn("predicted_class", lit(self.classes)[class_index])
            .withColumn("confidence", least(max_vote, lit(1.0)))
            .drop("memberships", "_votes")
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster and class, with the cluster ``center`` and class ``share``."""
        rows = (
            (cluster_id, center, name, share)
            for cluster_id, (center, shares) in enumerate(
                zip(self.centers, self.shares)
            )
            for name, share in zip(self.classes, shares)
        )
        schema = "cluster_id int, center array<double>, class_name string, share double"
        return create_small_dataframe(spark, rows, schema)


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return one row with ``n_points``, ``n_labeled`` and the ``accuracy`` on labeled points."""
    return predictions.agg(
        count("*").alias("n_points"),
        count("class_name").alias("n_labeled"),
        expr("avg(int(class_name = predicted_class))").alias("accuracy"),
    )


def _class_sums(points: DataFrame, dim: int) -> tuple[list[str], np.ndarray]:
    """Return the sorted classes and, for each, the feature sums and count of its valid points."""
    sum_exprs = ", ".join(f"sum(features[{i}])" for i in range(dim))
    per_class = (
        valid_points(points, dim)
        .filter("class_name IS NOT NULL")
        .groupBy("class_name")
        .agg(expr(f"array({sum_exprs}, count(*))"))
    )
    rows = sorted(collect_bounded(per_class, "classes", MAX_CLASSES))
    if not rows:
        raise NoPointsError("no valid point has a class")
    return [name for name, _ in rows], np.array([sums for _, sums in rows])


def _select_labeled(block: Block) -> Block:
    is_labeled = block["label"] >= 0
    return dict(
        zip(
            LABELED_COLUMNS,
            (block["features"][:, is_labeled], block["label"][is_labeled]),
        )
    )


def _summed_distance(
    centers: np.ndarray, points: np.ndarray, _: np.ndarray
) -> np.ndarray:
    return kernels.fast_distances(centers, points).min(axis=0).sum().reshape(1, 1)


def _class_weights(
    centers: np.ndarray, points: np.ndarray, labels: np.ndarray, settings: Settings
) -> np.ndarray:
    weights = kernels.compute_fit_weights(
        kernels.fast_distances(centers, points), settings
    )
    return np.array([np.bincount(labels, row, len(centers)) for row in weights])


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    totals = weights.sum(axis=1, keepdims=True)
    uniform = np.full_like(weights, 1 / weights.shape[1])
    return np.divide(weights, totals, out=uniform, where=totals > 0)

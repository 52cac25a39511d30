"""A persisted table of cluster assignments that supports inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from penumbra.centers import Centers, to_center_matrix
from penumbra.functions import vectors
from penumbra.functions.expressions import double_array
from penumbra.model import Model
from penumbra.operators.scoring import assign_clusters
from penumbra.runtime.storage import publishing
from penumbra.settings import Settings
from penumbra.sinks.keyed import KeyedTable

SCHEMA = "point_id bigint, cluster_id int, membership double, changed_at timestamp_ntz, change_id bigint"
KEYS = ("point_id",)


class AssignmentTable:
    """Cluster assignments for one model, updated incrementally from a change log.

    Each row records the change that produced it, and a deleted point is kept as a tombstone with a
    null cluster. The latest change therefore wins regardless of log order, batching or replays.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open an existing table created by :meth:`create`."""
        self._table = KeyedTable(spark, path, SCHEMA, KEYS)
        self._model = Model.load(spark, f"{path}/model.json")

    @classmethod
    def create(
        cls,
        points: DataFrame,
        path: str,
        centers: Centers,
        settings: Settings = Settings(),
    ) -> AssignmentTable:
        """Write assignments for the valid points to a new directory. Any change supersedes them."""
        spark = points.sparkSession
        model = Model(to_center_matrix(centers), settings)
        assignments = assign_clusters(
            points.select("point_id", "features"), model.centers, settings
        )
        with publishing(spark, path) as staging_dir:
            KeyedTable(spark, staging_dir, SCHEMA, KEYS).create(assignments)
            model.save(spark, f"{staging_dir}/model.json")
        return cls(spark, path)

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch of ``(change_id, point_id, changed_at, is_delete, features)`` rows.

        The latest ``changed_at`` wins for each point, with ties broken by highest ``change_id``. A
        point is deleted if ``is_delete`` is set or its features are invalid. Only changes newer
        than the stored row are upserted, so the merge is idempotent.

        Args:
            batch_id: An increasing id starting at 0, used to skip replays without reading them.
        """
        sort_key = struct("changed_at", "change_id")
        latest_change = max_by(
            struct("changed_at", "change_id", "is_delete", "features"), sort_key
        )
        existing = self._table.read().filter("change_id IS NOT NULL")
        updates = (
            changes.groupBy("point_id")
            .agg(latest_change.alias("change"))
            .select("point_id", "change.*")
            .join(
                existing.select("point_id", sort_key.alias("stored")),
                "point_id",
                "left",
            )
            .filter(col("stored").isNull() | (sort_key > col("stored")))
        )
        previous_version = self._table.version if batch_id is None else batch_id
        self._table.upsert(self._rows_for(updates), previous_version + 1)

    def read(self) -> DataFrame:
        """Return the non-deleted points as ``(point_id, cluster_id, membership, change_id)``."""
        return self._table.read().filter("cluster_id IS NOT NULL").drop("changed_at")

    def _rows_for(self, updates: DataFrame) -> DataFrame:
        centers = self._model.centers
        settings = self._model.settings
        is_active = (
            ~col("is_delete")
            & vectors.invalid_reason("features", centers.shape[1]).isNull()
        )
        # Give deletes a valid placeholder vector so that scoring does not drop them.
        features = when(is_active, col("features")).otherwise(double_array(centers[0]))
        scoring_input = updates.withColumns({"kept": is_active, "features": features})
        return assign_clusters(scoring_input, centers, settings).selectExpr(
            "point_id",
            "if(kept, cluster_id, NULL) AS cluster_id",
            "if(kept, membership, NULL) AS membership",
            "changed_at",
            "change_id",
        )

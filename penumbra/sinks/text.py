"""Text writers for memberships, centers and clusters. Each fails if the output path exists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from penumbra.functions.text import format_memberships, format_vector
from penumbra.runtime.frames import CONCURRENT_WRITERS_CONF, session_defaults
from penumbra.runtime.storage import require_absent


def write_memberships(scored: DataFrame, path: str) -> None:
    """Write each point's ``memberships`` as a line like ``[0.25, 0.75]``."""
    require_absent(scored.sparkSession, path)
    scored.select(format_memberships("memberships")).write.text(path)


def write_clusters(labeled: DataFrame, path: str) -> None:
    """Write each point's ``features`` as a comma-separated line under ``cluster_id=<id>``.

    Each task writes its own part file per cluster, so there is no shuffle and skewed cluster
    sizes do not slow the write. Empty clusters get no partition directory.
    """
    require_absent(labeled.sparkSession, path)
    lines = labeled.select("cluster_id", format_vector("features"))
    with session_defaults(labeled.sparkSession, CONCURRENT_WRITERS_CONF):
        lines.write.partitionBy("cluster_id").text(path)


def write_centers(centers: DataFrame, path: str) -> None:
    """Write ``(cluster_id, center)`` rows as one file of comma-separated lines in cluster order.

    If there is also a ``set_name`` column, write one file per set under ``set_name=<name>``.
    """
    require_absent(centers.sparkSession, path)
    partition_cols = ["set_name"] if "set_name" in centers.columns else []
    sorted_df = centers.repartition(*partition_cols or [1]).sortWithinPartitions(
        *partition_cols, "cluster_id"
    )
    sorted_df.select(*partition_cols, format_vector("center")).write.partitionBy(
        *partition_cols
    ).text(path)

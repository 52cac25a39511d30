"""Stream points from text files and write them partitioned by cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, transform, try_divide
from pyspark.sql.streaming import StreamingQuery

from penumbra.centers import Centers
from penumbra.model import Model
from penumbra.operators.blocks import scan_blocks
from penumbra.operators.scoring import score
from penumbra.operators.training import iteration_statistic
from penumbra.runtime import storage
from penumbra.runtime.frames import (
    cached,
    collect_bounded,
    run_concurrently,
    create_small_dataframe,
)
from penumbra.settings import Settings
from penumbra.sinks.text import write_clusters
from penumbra.sources import text
from penumbra.streaming.context import StreamContext, TableSpec

CANDIDATES = TableSpec(
    "candidates",
    "cluster_id int, weighted_sum array<double>, total_weight double, candidate array<double>",
    keys=("cluster_id",),
)


def watch_lines(
    spark: SparkSession,
    path: str,
    *,
    in_parts: bool = False,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from the text files in a directory or glob.

    Args:
        in_parts: Whether each input arrives as a ``file_name=<name>`` directory of part files.
    """
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if in_parts:
        lines = reader.schema("value string, file_name string").text(path)
    else:
        lines = reader.text(path).withColumn("file_name", text.source_file_name())
    return lines.selectExpr("file_name", "value AS line_text")


def cluster_landing_files(
    context: StreamContext,
    lines: DataFrame,
    centers: Centers,
    settings: Settings = Settings(),
    separator: str = text.DEFAULT_SEPARATOR,
) -> list[StreamingQuery]:
    """Route streamed lines to ``clusters`` or ``quarantine``, and update ``candidates``.

    Each batch is parsed once for all three outputs. It adds a ``batch=<n>`` partition to the
    quarantine and to each cluster directory, skipping any written by an interrupted attempt.
    """
    model = Model(context.pin(centers, settings), settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine_path = context.path(f"quarantine/batch={batch_id}")
            storage.write_once(text.rejected_lines(batch_df), quarantine_path)
            points = text.accepted_lines(batch_df)
            run_concurrently(
                context.spark,
                lambda: _append_to_clusters(
                    context, score(points, model.centers), batch_id
                ),
                lambda: _upsert_candidates(context, points, model, batch_id),
            )

    parsed_df = text.validate_lines(
        text.with_features(lines, separator), model.centers.shape[1]
    )
    return [context.each_batch("clusters", parsed_df, process_batch)]


def read_running_clusters(context: StreamContext) -> DataFrame:
    """Return the ``n_points`` written, ``total_weight`` and ``candidate`` per ``cluster_id``.

    The candidate center is the weighted mean of all points so far. Its elements are null when the
    total weight is zero.
    """
    schema = "value string, cluster_id int"
    members = storage.read_or_empty(
        context.spark, context.path("clusters"), schema, "text"
    )
    sizes = members.groupBy("cluster_id").count()
    return (
        context.table(CANDIDATES)
        .read()
        .join(broadcast(sizes), "cluster_id", "left")
        .selectExpr(
            "cluster_id", "coalesce(count, 0) AS n_points", "total_weight", "candidate"
        )
    )


def _append_to_clusters(
    context: StreamContext, labeled_df: DataFrame, batch_id: int
) -> None:
    path = context.path("clusters")
    batch_dir = f"batch={batch_id}"
    with storage.publishing_partitions(
        context.spark, path, "cluster_id", batch_dir
    ) as staging_path:
        write_clusters(labeled_df, staging_path)


def _upsert_candidates(
    context: StreamContext, points: DataFrame, model: Model, batch_id: int
) -> None:
    table = context.table(CANDIDATES)
    blocks = scan_blocks(points, model.centers.shape[1])
    sums = blocks.total(iteration_statistic(blocks, model))
    for row in collect_bounded(table.read(), "clusters"):
        sums[row.cluster_id] += np.append(row.weighted_sum, row.total_weight)
    totals = create_small_dataframe(
        context.spark,
        ((cluster_id, row[:-1], row[-1]) for cluster_id, row in enumerate(sums)),
        "cluster_id int, weighted_sum array<double>, total_weight double",
    )
    candidate = transform(
        "weighted_sum", lambda total: try_divide(total, "total_weight")
    )
    table.upsert(totals.withColumn("candidate", candidate).coalesce(1), batch_id)

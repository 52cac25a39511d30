"""Score delimited text files against saved centers, without fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from penumbra.operators.scoring import score
from penumbra.runtime.frames import cached, run_concurrently
from penumbra.runtime.storage import publishing
from penumbra.settings import Settings
from penumbra.sinks.text import write_clusters, write_memberships
from penumbra.sources import text


def score_files(
    spark: SparkSession,
    input_path: str,
    centers_path: str,
    out_dir: str,
    settings: Settings = Settings(),
    separator: str = text.DEFAULT_SEPARATOR,
) -> DataFrame:
    """Write ``memberships``, ``clusters``, ``quarantine`` and ``report`` to a new directory.

    Returns the report: ``n_points`` and their ``mean_membership`` for each ``file_name`` and
    ``cluster_id`` pair with at least one point.
    """
    centers = text.read_centers(spark, centers_path)
    validated = text.validate_lines(
        text.read_points(spark, input_path, separator), centers.shape[1]
    )
    with publishing(spark, out_dir) as staging_dir, cached(validated) as lines:
        text.rejected_lines(lines).write.parquet(f"{staging_dir}/quarantine")
        scored = score(text.accepted_lines(lines), centers, settings)
        report = scored.groupBy("file_name", "cluster_id").agg(
            count("*").alias("n_points"), avg("membership").alias("mean_membership")
        )
        run_concurrently(
            spark,
            lambda: write_memberships(scored, f"{staging_dir}/memberships"),
            lambda: write_clusters(scored, f"{staging_dir}/clusters"),
            lambda: report.write.parquet(f"{staging_dir}/report"),
        )
    return spark.read.schema(report.schema).parquet(f"{out_dir}/report")

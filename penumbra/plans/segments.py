"""Fuzzy segmentation of parts and customers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date

from penumbra.functions.expressions import is_finite
from penumbra.model import Model
from penumbra.operators.blocks import packed
from penumbra.operators.evaluation import cluster_sizes
from penumbra.operators.preparation import Scaler
from penumbra.operators.scoring import assign_clusters
from penumbra.operators.seeding import first_points
from penumbra.operators.training import fit, fit_blocks
from penumbra.plans.common import STANDARD_FCM_SETTINGS
from penumbra.runtime.frames import create_small_dataframe
from penumbra.runtime.storage import checkpoint
from penumbra.sources.tables import read_table


def segment_parts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Segment parts by size and price, and return each segment's center and part count."""
    parts = read_table(spark, data_dir, "part").selectExpr(
        "p_partkey AS point_id",
        "array(double(p_size), double(p_retailprice)) AS features",
    )
    with packed(parts, 2) as blocks:
        model = fit_blocks(
            blocks, Model(first_points(parts, 2, k), STANDARD_FCM_SETTINGS)
        )
        sizes = cluster_sizes(blocks, model.centers)
    return create_small_dataframe(
        spark,
        (
            (cluster_id, *center, sizes[cluster_id])
            for cluster_id, center in enumerate(model.centers)
        ),
        "cluster_id int, p_size double, p_retailprice double, n_parts bigint",
    )


def segment_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) features and segment."""
    customers = compute_rfm_features(read_table(spark, data_dir, "orders"))
    points = customers.selectExpr(
        "*",
        "o_custkey AS point_id",
        "array(double(recency_days), n_orders, spend) AS features",
    )
    scaled = Scaler.of(points, 3).transform(points)
    settings = replace(STANDARD_FCM_SETTINGS, epsilon=0.1, max_iter=20)
    model = fit(scaled, first_points(scaled, 3, k), settings)
    return assign_clusters(scaled, model.centers, settings).drop("point_id", "features")


def compute_rfm_features(orders: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``n_orders`` and ``spend`` for each ``o_custkey``.

    Recency is relative to the latest order date across all customers. Orders without a
    customer, a date or a finite price are excluded.
    """
    valid_orders = orders.dropna(subset=["o_custkey", "o_orderdate"]).filter(
        is_finite("o_totalprice")
    )
    totals = checkpoint(
        valid_orders.groupBy("o_custkey").agg(
            F.max(unix_date(col("o_orderdate").cast("date"))).alias("last_day"),
            count("*").alias("n_orders"),
            F.sum(col("o_totalprice").cast("double")).alias("spend"),
        )
    )
    latest_order_day = totals.agg(F.max("last_day")).first()[0] or 0
    recency = (latest_order_day - col("last_day")).alias("recency_days")
    return totals.select("o_custkey", recency, "n_orders", "spend")

"""DuckDB SQL reference queries for :mod:`penumbra.plans.segments`."""

from __future__ import annotations

from penumbra.plans.common_sql import (
    CLUSTER_SIZE,
    fit_ctes,
    fit_query,
    settings,
    cte_query,
    valid,
)
from penumbra.plans.fitting_sql import feature_stats_sql, standardize_sql


def first_five_centers_sql(run_settings: str) -> str:
    """Build SQL that selects the five points with the lowest IDs as initial centers."""
    return f"""
    SELECT 0 AS run, (row_number() OVER (ORDER BY point_id) - 1)::INT AS cluster_id,
        features AS center, {run_settings}
    FROM valid QUALIFY cluster_id < 5"""


SEGMENT_PARTS = fit_query(
    f"""
    SELECT cluster_id, center[1] AS p_size, center[2] AS p_retailprice, {CLUSTER_SIZE} AS n_parts
    FROM final_pairs GROUP BY ALL""",
    first_five_centers_sql(settings(m=2)),
    valid=valid(
        "(SELECT p_partkey point_id, [p_size, p_retailprice] features FROM part)", dim=2
    ),
)

SEGMENT_CUSTOMERS = cte_query(
    """
    SELECT point_id AS o_custkey, recency_days, n_orders, spend, cluster_id, membership
    FROM final_pairs WHERE place = 1""",
    customers="""
    SELECT *, [recency_days, n_orders, spend] AS features FROM (
        SELECT o_custkey AS point_id, count(*) AS n_orders, sum(o_totalprice) AS spend,
            (max(max(o_orderdate::DATE)) OVER () - max(o_orderdate::DATE))::INT AS recency_days
        FROM orders
        WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND isfinite(o_totalprice)
        GROUP BY o_custkey)""",
    moments=feature_stats_sql("customers"),
    valid=standardize_sql("customers", "features"),
    centers=first_five_centers_sql(settings(m=2, epsilon=0.1, max_iter=20)),
    **fit_ctes(),
)

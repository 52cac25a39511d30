"""DuckDB SQL reference queries for :mod:`penumbra.plans.fitting`."""

from __future__ import annotations

from penumbra.plans.common_sql import (
    COORDINATES,
    OBJECTIVE,
    PARTIAL_DISTANCE,
    CLUSTER_SIZE,
    fit_ctes,
    fit_query,
    radii_sql,
    score_pairs_sql,
    settings,
    cte_query,
    stored,
    valid,
)


def per_cluster(columns: str) -> str:
    """Build SQL for the final center coordinates and per-cluster aggregates of scored points."""
    return f"""
    SELECT cluster_id, {COORDINATES}, * EXCLUDE (cluster_id, center)
    FROM (SELECT cluster_id, center, {columns} FROM final_pairs GROUP BY ALL)"""


def first_distinct_centers_sql(group_key: str, k: int, run_settings: str) -> str:
    """Build SQL that selects each group's first ``k`` distinct vectors as its initial centers."""
    return f"""
    SELECT {group_key} AS run, features AS center, {run_settings},
        (row_number() OVER (PARTITION BY {group_key} ORDER BY min(point_id)) - 1)::INT AS cluster_id
    FROM valid WHERE {group_key} IS NOT NULL GROUP BY {group_key}, features QUALIFY cluster_id < {k}"""


def feature_stats_sql(points: str) -> str:
    """Build SQL that returns a single row of per-feature ``means`` and ``scales``."""
    return f"""
    SELECT list(mean ORDER BY i) AS means, list(if(spread = 0, 1, spread) ORDER BY i) AS scales
    FROM (
        SELECT i, avg(x) AS mean, stddev_pop(x) AS spread
        FROM (SELECT unnest(features) AS x, generate_subscripts(features, 1) AS i FROM {points})
        GROUP BY i)"""


def standardize_sql(relation: str, vector_col: str) -> str:
    """Build SQL that standardizes a vector column using the statistics in the ``moments`` CTE."""
    return f"""
    SELECT * EXCLUDE (means, scales)
        REPLACE (list_transform({vector_col}, lambda x, i: (x - means[i]) / scales[i]) AS {vector_col})
    FROM {relation}, moments"""


PAIRS_BY_STEP = score_pairs_sql("(SELECT * REPLACE (step AS run) FROM final_trace)")

FIT = fit_query(
    f"SELECT cluster_id, {COORDINATES}, passes, converged FROM final",
    stored("start", m=10),
)

FIT_SUMMARY = fit_query(
    """
    SELECT step - 1 AS iteration, (count(*) FILTER (total_weight > 0))::INT AS n_candidates,
        (count(*) FILTER (shift > epsilon * epsilon))::INT AS n_moved, max(shift) AS max_shift,
        CASE WHEN n_moved = 0 THEN 'converged' WHEN step = 5 THEN 'max_iter' END AS stop_reason
    FROM final_trace WHERE step > 0 GROUP BY step""",
    stored("start", m=10),
)

LABEL_CHANGES_BY_PASS = fit_query(
    """
    SELECT a.step AS iteration, a.cluster_id AS from_cluster, b.cluster_id AS to_cluster,
        count(*) AS n_points
    FROM by_step a JOIN by_step b ON a.point_id = b.point_id AND a.step + 1 = b.step
    WHERE a.place = 1 AND b.place = 1 AND b.running GROUP BY ALL""",
    stored("start", m=10),
    by_step=PAIRS_BY_STEP,
)

FIT_TO_CONVERGENCE = fit_query(
    f"""
    SELECT cluster_id, {COORDINATES}, passes, converged,
        (SELECT {OBJECTIVE} FROM final_pairs) AS objective
    FROM final""",
    stored("start", m=2, epsilon=0.01, max_iter=100),
)

FIT_WEIGHTED_POINTS = cte_query(
    per_cluster("sum(if(place = 1, coalesce(weight, 1), 0)) AS cluster_weight"),
    valid=f"{valid()} AND coalesce(isfinite(weight) AND weight > 0, true)",
    centers=stored("start", m=2),
    **fit_ctes(weight="coalesce(weight, 1)"),
)

FIT_STANDARDIZED = cte_query(
    f"""
    SELECT cluster_id, dim, coord * scales[dim + 1] + means[dim + 1] AS coord, n_points, passes
    FROM ({per_cluster(f"{CLUSTER_SIZE} AS n_points, passes")}), moments""",
    unscaled=valid(),
    moments=feature_stats_sql("unscaled"),
    valid=standardize_sql("unscaled", "features"),
    centers=standardize_sql(
        f"({stored('start', m=2, epsilon=0.1, max_iter=20)})", "center"
    ),
    **fit_ctes(),
)

FIT_INCOMPLETE_POINTS = cte_query(
    per_cluster(f"{CLUSTER_SIZE} AS n_points"),
    valid="""
    SELECT * FROM points WHERE len(features) = 6 AND list_count(features) > 0
        AND list_filter(features, lambda x: NOT isfinite(x)) = []""",
    centers=stored("start", m=2),
    **fit_ctes(distance=PARTIAL_DISTANCE),
)

FIT_WIDE_VECTORS = fit_query(
    per_cluster(f"{CLUSTER_SIZE} AS n_points, passes"),
    stored("wide", m=1.2, dim=128),
    valid=valid("wide_points", dim=128),
)

FIT_MANY_CLUSTERS = fit_query(
    per_cluster(f"{CLUSTER_SIZE} AS n_points, passes"), stored("fine", m=1.5)
)

FIT_PER_SOURCE = cte_query(
    f"""
    SELECT source_id, cluster_id, {COORDINATES}, n_points, passes
    FROM (
        SELECT source_id, cluster_id, center, passes, count(*) AS n_points
        FROM final_pairs GROUP BY ALL)""",
    valid=valid(),
    centers=first_distinct_centers_sql("source_id", 5, settings(m=2)),
    **fit_ctes(on="source_id = run"),
)

FIT_SUBCLUSTERS = cte_query(
    f"""
    SELECT parent_id, cluster_id AS child_id, {COORDINATES}, n_points
    FROM (SELECT parent_id, cluster_id, center, {CLUSTER_SIZE} n_points FROM final_pairs GROUP BY ALL)""",
    unlabeled=valid(),
    parents=stored("live", m=2),
    valid=f"""
    SELECT point_id, features, cluster_id AS parent_id
    FROM ({score_pairs_sql("parents", "unlabeled")}) WHERE place = 1""",
    centers=first_distinct_centers_sql("parent_id", 3, settings(m=1.5, max_iter=10)),
    **fit_ctes(on="parent_id = run"),
)

REFIT_WITHOUT_OUTLIERS = fit_query(
    """
    SELECT cluster_id, (generate_subscripts(refit.center, 1) - 1)::INT AS dim,
        unnest(final.center) AS first_coord, unnest(refit.center) AS coord,
        (SELECT count(*) FROM labeled WHERE far AND labeled.label = cluster_id) AS n_dropped
    FROM final JOIN refit USING (cluster_id)""",
    stored("start", m=2, epsilon=0.1, max_iter=10),
    labeled=f"""
    SELECT point_id, features, cluster_id AS label, distance > radius AS far
    FROM final_pairs JOIN ({radii_sql("final_pairs")}) USING (cluster_id) WHERE place = 1""",
    kept="SELECT * FROM labeled WHERE NOT far",
    **fit_ctes("refit", centers="final", points="kept"),
)

FIT_WITH_NOISE_CLUSTER = cte_query(
    per_cluster(
        """count(*) FILTER (place = 1 AND distance <= noise_distance) AS n_points,
        count(*) FILTER (place = 1 AND distance > noise_distance) AS n_noise, noise_distance"""
    ),
    valid=valid(),
    centers=stored("start", m=2),
    **fit_ctes("plain"),
    with_reach="""
    SELECT point_id, features, 2 * sqrt(avg(distance * distance) OVER ()) AS noise_distance
    FROM plain_pairs WHERE place = 1""",
    **fit_ctes(
        centers=f"(SELECT run, cluster_id, center, {settings(2, 0.1, max_iter=10)} FROM plain)",
        points="with_reach",
        weight="pow(1 + membership * pow((distance + 1e-3) / (noise_distance + 1e-3), 2), -m)",
    ),
)

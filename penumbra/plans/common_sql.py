"""DuckDB SQL fragments that implement the clustering formulas over all point-center pairs.

A centers relation has the columns ``run, cluster_id, center, m, epsilon, max_iter, smoothing``.
Each ``run`` is scored or fitted independently.
"""

from __future__ import annotations

DISTANCE = "list_distance(features, center)"
PARTIAL_DISTANCE = """sqrt(
    list_sum(list_transform(features, lambda x, i: (x - center[i]) * (x - center[i])))
    * len(features) / list_count(features))"""
COORDINATES = (
    "(generate_subscripts(center, 1) - 1)::INT AS dim, unnest(center) AS coord"
)
OBJECTIVE = "sum(pow(membership, m) * distance * distance)"
CLUSTER_SIZE = "count(*) FILTER (place = 1)"
RUN_COLUMNS = "run, cluster_id, center, m, epsilon, max_iter, smoothing"


def cte_query(select_sql: str, **ctes: str) -> str:
    """Build a query with materialized CTEs, which may reference themselves and earlier CTEs."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH RECURSIVE {definitions}\n{select_sql}"


def is_valid_vector(vector: str) -> str:
    """Build a predicate that checks a vector is non-empty with only non-null, finite elements."""
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return f"coalesce(len({vector}) > 0 AND {finite_count} = len({vector}), false)"


def valid(table: str = "points", dim: int = 6) -> str:
    """Build a query for the valid points of a table."""
    return f"SELECT * FROM {table} WHERE len(features) = {dim} AND {is_valid_vector('features')}"


def settings(m: float | str, epsilon: float = 0.7, max_iter: int = 5) -> str:
    """Build the select list for the settings columns of a centers relation."""
    return f"{m}::DOUBLE AS m, {epsilon}::DOUBLE AS epsilon, {max_iter} AS max_iter, 1e-3 smoothing"


def stored(
    names: str, m: float, epsilon: float = 0.7, max_iter: int = 5, dim: int = 6
) -> str:
    """Build a query for the stored center sets whose names match a regular expression."""
    return f"""
    SELECT set_name AS run, cluster_id, center, {settings(m, epsilon, max_iter)}
    FROM center_sets WHERE regexp_full_match(set_name, '{names}') AND len(center) = {dim}"""


def requested(max_iter: str) -> str:
    """Build a query for the centers and settings of the valid rows of ``run_settings``."""
    return f"""
    SELECT * FROM (
        SELECT run_name AS run, cluster_id, center, coalesce(fuzziness, 10) AS m,
            coalesce(epsilon, 7e-1) AS epsilon, {max_iter} AS max_iter,
            coalesce(smoothing, 1e-3) AS smoothing
        FROM run_settings JOIN center_sets USING (set_name))
    WHERE isfinite(m) AND isfinite(epsilon) AND isfinite(smoothing)
        AND m > 1 AND epsilon >= 0 AND max_iter >= 0 AND smoothing > 0 AND len(center) = 6"""


def score_pairs_sql(
    centers: str = "centers",
    points: str = "valid",
    on: str = "true",
    distance: str = DISTANCE,
) -> str:
    """Build a query for the ``distance``, ``membership`` and ``place`` of each point-center pair.

    ``place`` ranks a point's centers by distance, with 1 being the nearest.
    """
    partition_clause = "PARTITION BY run, point_id"
    return f"""
    SELECT *, pull / sum(pull) OVER ({partition_clause}) AS membership,
        (row_number() OVER ({partition_clause} ORDER BY distance, cluster_id))::INT AS place
    FROM (
        SELECT *, pow(
            (min(distance) OVER ({partition_clause}) + smoothing) / (distance + smoothing), 2 / (m - 1)
        ) AS pull
        FROM (SELECT *, {distance} AS distance FROM {points} JOIN {centers} ON {on}))"""


def iteration_sql(
    centers: str = "centers", by: str = "", weight: str = "1", **scoring_kwargs: str
) -> str:
    """Build a query for one iteration.

    Adds ``weighted_sum``, ``total_weight``, ``candidate``, ``shift`` and ``moved`` to the centers.
    """
    group_keys = f"run, cluster_id{by and ', '}{by}"
    return f"""
    SELECT *, list_distance(center, candidate) AS shift, shift > epsilon * epsilon AS moved
    FROM (
        SELECT *, list_transform(center, lambda x, i: coalesce(mean[i], x)) AS candidate
        FROM {centers} JOIN (
            SELECT {group_keys}, list(total ORDER BY i) AS weighted_sum, max(mass) AS total_weight,
                list(total / nullif(mass, 0) ORDER BY i) AS mean
            FROM (
                SELECT {group_keys}, i, fsum(w * x) AS total, fsum(if(x IS NULL, 0, w)) AS mass
                FROM (
                    SELECT {group_keys}, w, unnest(features) AS x, generate_subscripts(features, 1) AS i
                    FROM (
                        SELECT *, {weight} * pow(membership, m) AS w
                        FROM ({score_pairs_sql(centers, **scoring_kwargs)})))
                GROUP BY ALL)
            GROUP BY ALL) USING (run, cluster_id))"""


def fit_ctes(
    name: str = "final",
    centers: str = "centers",
    weight: str = "1",
    **scoring_kwargs: str,
) -> dict[str, str]:
    """Build the CTEs for a fit.

    ``<name>_trace`` holds the centers after each ``step``, with the initial centers at step 0.
    ``<name>`` holds the final centers, with ``passes`` and ``converged``. ``<name>_pairs`` holds
    the points scored against the final centers.
    """
    active_centers = f"(SELECT {RUN_COLUMNS}, step FROM {name}_trace WHERE running AND step < max_iter)"
    trace = f"""
    SELECT {RUN_COLUMNS}, 0 AS step, true AS running, 0e0 AS shift, 0e0 AS total_weight
    FROM {centers}
    UNION ALL
    SELECT run, cluster_id, CASE WHEN moved THEN candidate ELSE center END, m, epsilon, max_iter,
        smoothing, step + 1, bool_or(moved) OVER (PARTITION BY run), shift, total_weight
    FROM ({iteration_sql(active_centers, weight=weight, **scoring_kwargs)})"""
    final_centers = f"""
    SELECT {RUN_COLUMNS}, step - (NOT running)::INT AS passes, NOT running AS converged
    FROM {name}_trace QUALIFY step = max(step) OVER (PARTITION BY run)"""
    return {
        f"{name}_trace": trace,
        name: final_centers,
        f"{name}_pairs": score_pairs_sql(name, **scoring_kwargs),
    }


def radii_sql(pairs: str) -> str:
    """Build a query for each cluster's radius: the nearest-rank 99th percentile of distance."""
    return f"""
    SELECT cluster_id, min(distance) FILTER (100 * reached >= 99 * n) AS radius
    FROM (
        SELECT cluster_id, distance, count(*) OVER (PARTITION BY cluster_id) AS n,
            row_number() OVER (PARTITION BY cluster_id ORDER BY distance) AS reached
        FROM {pairs} WHERE place = 1)
    GROUP BY ALL"""


def min_separation_sql(centers: str) -> str:
    """Build a query for the minimum pairwise distance between centers in each run."""
    return f"""
    SELECT a.run, min(list_distance(a.center, b.center)) AS separation
    FROM {centers} a LEFT JOIN {centers} b ON a.run = b.run AND a.cluster_id < b.cluster_id
    GROUP BY ALL"""


def scoring_query(select_sql: str, names: str, m: float, **extra_ctes: str) -> str:
    """Build a query over ``pairs``, the valid points scored against stored center sets."""
    ctes = {"valid": valid(), "centers": stored(names, m), "pairs": score_pairs_sql()}
    return cte_query(select_sql, **ctes | extra_ctes)


def fit_query(select_sql: str, centers: str, **extra_ctes: str) -> str:
    """Build a query over the CTEs from :func:`fit_ctes`, fitted to the valid points."""
    ctes = {"valid": valid(), "centers": centers, **fit_ctes()}
    return cte_query(select_sql, **ctes | extra_ctes)

"""DuckDB SQL equivalents of the plans in :mod:`penumbra.plans.updates`."""

from penumbra.plans.common_sql import (
    iteration_sql,
    requested,
    scoring_query,
    cte_query,
    valid,
)

DIM = "(generate_subscripts(center, 1) - 1)::INT AS dim"

WEIGHTED_SUMS = scoring_query(
    f"SELECT cluster_id, {DIM}, unnest(weighted_sum) AS weighted_sum, total_weight FROM updated",
    "start",
    m=10,
    updated=iteration_sql(),
)

CANDIDATE_CENTERS = scoring_query(
    f"SELECT run AS set_name, cluster_id, {DIM}, unnest(candidate) AS coord FROM updated",
    ".*",
    m=10,
    updated=iteration_sql(),
)

UPDATE_CENTERS = scoring_query(
    f"""
    SELECT cluster_id, {DIM}, unnest(center) AS old_coord, unnest(candidate) AS candidate_coord,
        shift, moved, unnest(if(moved, candidate, center)) AS new_coord
    FROM updated""",
    "live",
    m=10,
    updated=iteration_sql(),
)

HAS_CONVERGED = cte_query(
    """
    SELECT run AS run_name, (count(*) FILTER (moved))::INT AS n_moved, max(shift) AS max_shift,
        NOT bool_or(moved) AS converged
    FROM updated GROUP BY run""",
    valid=valid(),
    centers=requested(max_iter="1"),
    updated=iteration_sql(),
)

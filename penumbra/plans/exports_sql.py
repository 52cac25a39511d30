"""DuckDB SQL reference queries for :mod:`penumbra.plans.exports`."""

from penumbra.plans.common_sql import CLUSTER_SIZE, fit_query, scoring_query, stored
from penumbra.plans.fitting_sql import PAIRS_BY_STEP
from penumbra.plans.preparation_sql import format_vector_sql

WRITE_MEMBERSHIPS = scoring_query(
    """
    SELECT cluster_id, count(*) AS n_lines, sum(membership) AS sum_membership,
        min(membership) AS min_membership, max(membership) AS max_membership
    FROM pairs GROUP BY cluster_id""",
    "live",
    m=10,
)

WRITE_CENTERS = f"SELECT set_name, cluster_id, {format_vector_sql('center')} AS line_text FROM center_sets"

WRITE_CLUSTERS = scoring_query(
    f"""
    SELECT cluster_id, {format_vector_sql("features")} AS line_text, count(*) AS n_copies
    FROM pairs WHERE place = 1 GROUP BY ALL""",
    "live",
    m=10,
)

CLUSTER_TABLE = fit_query(
    "SELECT point_id, source_id, cluster_id, membership FROM final_pairs WHERE place = 1",
    stored("start", m=10),
)

ITERATION_SNAPSHOTS = fit_query(
    """
    SELECT a.step AS iteration, a.cluster_id, (i - 1)::INT AS dim, a.mean_membership,
        if(b.running, b.center[i], NULL) AS coord, if(b.running, b.n_points, NULL) AS n_points
    FROM states a JOIN states b ON a.cluster_id = b.cluster_id AND a.step + 1 = b.step,
        range(1, 7) dims(i)""",
    stored("start", m=2),
    states=f"""
    SELECT step, running, cluster_id, center, avg(membership) AS mean_membership, {CLUSTER_SIZE} AS n_points
    FROM ({PAIRS_BY_STEP}) GROUP BY ALL""",
)

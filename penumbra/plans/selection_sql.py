"""DuckDB SQL equivalents of the plans in :mod:`penumbra.plans.selection`."""

from penumbra.plans.common_sql import (
    COORDINATES,
    OBJECTIVE,
    CLUSTER_SIZE,
    fit_query,
    requested,
    scoring_query,
    min_separation_sql,
    settings,
    stored,
)

XIE_BENI = f"{OBJECTIVE} / nullif({CLUSTER_SIZE} * pow(any_value(separation), 2), 0)"

FIT_RUN_SETTINGS = fit_query(
    f"""
    SELECT run_name, coalesce(status, 'rejected') AS status, passes, objective
    FROM run_settings LEFT JOIN (
        SELECT run, if(converged, 'converged', 'max_iter') AS status, passes, {OBJECTIVE} objective
        FROM final_pairs GROUP BY ALL) ON run = run_name""",
    requested(max_iter="coalesce(max_iter, 5)"),
)

CHOOSE_CLUSTER_COUNT = fit_query(
    f"""
    SELECT *, xie_beni IS NOT NULL AND row_number() OVER (ORDER BY xie_beni, k) = 1 AS is_best
    FROM (
        SELECT run AS set_name, max(place) AS k, passes, {OBJECTIVE} AS objective,
            {XIE_BENI} AS xie_beni
        FROM final_pairs JOIN ({min_separation_sql("final")}) USING (run) GROUP BY run, passes)""",
    stored("k[2-8]", m=2, max_iter=20),
)

COMPARE_FUZZINESS = fit_query(
    f"""
    SELECT m AS fuzziness, passes, sum(membership * membership) / {CLUSTER_SIZE} AS partition_coefficient,
        avg(membership) FILTER (place = 1) AS mean_top_membership, separation AS min_separation
    FROM final_pairs JOIN ({min_separation_sql("final")}) USING (run) GROUP BY ALL""",
    f"""
    SELECT run, cluster_id, center, {settings(m="run")}
    FROM center_sets, unnest([1.25, 1.5, 2, 3, 5, 10]) choices(run) WHERE set_name = 'start'""",
)

BEST_OF_RESTARTS = fit_query(
    f"""
    SELECT run AS set_name, cluster_id, {COORDINATES}, objective, is_best
    FROM final JOIN (
        SELECT run, {OBJECTIVE} AS objective,
            row_number() OVER (ORDER BY objective, run) = 1 AS is_best
        FROM final_pairs GROUP BY run) USING (run)""",
    stored("try[1-6]", m=2),
)

VALIDITY_INDICES = scoring_query(
    f"""
    SELECT run AS set_name, {CLUSTER_SIZE} AS n_points, {OBJECTIVE} AS objective,
        sum(membership * membership) / n_points AS partition_coefficient,
        sum(if(membership > 0, -membership * ln(membership), 0)) / n_points AS partition_entropy,
        {XIE_BENI} AS xie_beni
    FROM pairs JOIN ({min_separation_sql("centers")}) USING (run) GROUP BY run""",
    ".*",
    m=2,
)

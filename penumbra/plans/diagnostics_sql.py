"""DuckDB reference queries for :mod:`penumbra.plans.diagnostics`."""

from penumbra.plans.common_sql import (
    CLUSTER_SIZE,
    fit_query,
    radii_sql,
    score_pairs_sql,
    scoring_query,
    stored,
    valid,
)

COMPARE_CENTER_SETS = scoring_query(
    """
    SELECT live_cluster, next_cluster, n AS n_points, n / live_size AS live_share,
        coalesce((together - chance) / nullif((in_live + in_next) / 2 - chance, 0), 1) adjusted_rand
    FROM cells, (
        SELECT sum(n * (n - 1) / 2) AS together, sum(n * (live_size - 1) / 2) AS in_live,
            sum(n * (next_size - 1) / 2) AS in_next,
            in_live * in_next / nullif(sum(n) * (sum(n) - 1) / 2, 0) AS chance
        FROM cells)""",
    "live|next",
    m=2,
    cells="""
    SELECT a.cluster_id AS live_cluster, b.cluster_id AS next_cluster, count(*) AS n,
        sum(n) OVER (PARTITION BY live_cluster) AS live_size,
        sum(n) OVER (PARTITION BY next_cluster) AS next_size
    FROM pairs a JOIN pairs b USING (point_id, place)
    WHERE place = 1 AND a.run = 'live' AND b.run = 'next' GROUP BY 1, 2""",
)

CLUSTER_PROFILES = scoring_query(
    """
    SELECT cluster_id, dim, count(x) AS n_points, avg(x) AS mean_value, stddev_pop(x) AS std_value,
        min(x) AS min_value, max(x) AS max_value
    FROM (
        SELECT cluster_id, (generate_subscripts(features, 1) - 1)::INT AS dim,
            if(place = 1, unnest(features), NULL) AS x
        FROM pairs)
    GROUP BY ALL""",
    "live",
    m=2,
)

FUZZY_COVARIANCES = scoring_query(
    """
    SELECT cluster_id, (a - 1)::INT AS dim_a, (b - 1)::INT AS dim_b,
        sum(pow(membership, m) * (features[a] - center[a]) * (features[b] - center[b]))
            / nullif(sum(pow(membership, m)), 0) AS covariance
    FROM pairs, range(1, 7) firsts(a), range(1, 7) seconds(b) WHERE a <= b GROUP BY ALL""",
    "live",
    m=2,
)

CLUSTER_OVERLAP = scoring_query(
    """
    SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b,
        list_distance(a.center, b.center) AS center_distance,
        sum(least(a.membership, b.membership)) / sum(greatest(a.membership, b.membership)) overlap,
        count(*) FILTER (a.place + b.place = 3) AS n_border
    FROM pairs a JOIN pairs b USING (point_id) WHERE a.cluster_id < b.cluster_id GROUP BY ALL""",
    "next",
    m=2,
)

CLUSTER_EXEMPLARS = scoring_query(
    """
    SELECT cluster_id, standing::INT AS place, point_id, membership, n_copies
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY cluster_id ORDER BY membership DESC, point_id) standing
        FROM pairs WHERE place = 1)
    WHERE standing <= 10""",
    "live",
    m=2,
    valid=f"""
    SELECT features, min(point_id) AS point_id, count(*) AS n_copies
    FROM ({valid()}) GROUP BY features""",
)

SOURCE_MEMBERSHIP_MIX = scoring_query(
    f"""
    SELECT source_id, cluster_id, source_name, {CLUSTER_SIZE} AS n_points, avg(membership) mean_membership
    FROM pairs LEFT JOIN point_sources USING (source_id)
    WHERE source_id IS NOT NULL GROUP BY ALL""",
    "live",
    m=2,
)

SOURCE_TRANSITIONS = scoring_query(
    """
    SELECT from_cluster, cluster_id AS to_cluster, count(*) AS n_steps,
        n_steps / sum(n_steps) OVER (PARTITION BY from_cluster) AS share
    FROM (
        SELECT cluster_id, lag(cluster_id) OVER (
            PARTITION BY source_id ORDER BY observed_at, point_id) AS from_cluster
        FROM pairs WHERE place = 1 AND source_id IS NOT NULL AND observed_at IS NOT NULL)
    WHERE from_cluster IS NOT NULL GROUP BY 1, 2""",
    "live",
    m=2,
)

DISTANCE_OUTLIERS = scoring_query(
    f"""
    SELECT point_id, cluster_id, distance, radius
    FROM pairs JOIN ({radii_sql("pairs")}) USING (cluster_id) WHERE place = 1 AND distance > radius""",
    "live",
    m=2,
)

FLAG_NOVEL_POINTS = fit_query(
    f"""
    SELECT point_id, cluster_id, distance, radius, coalesce(distance > radius, true) AS is_novel
    FROM ({score_pairs_sql("final", "arrivals")}) LEFT JOIN ({radii_sql("final_pairs")}) USING (cluster_id)
    WHERE place = 1""",
    stored("start", m=2),
    arrivals=valid("(SELECT DISTINCT * FROM point_feed)"),
)

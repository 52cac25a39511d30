"""DuckDB SQL reference queries for :mod:`penumbra.plans.scoring`."""

from penumbra.plans.common_sql import scoring_query

CENTER_DISTANCES = scoring_query(
    "SELECT point_id, cluster_id, distance FROM pairs", "live", m=10
)

MEMBERSHIPS = scoring_query(
    "SELECT point_id, cluster_id, membership FROM pairs", "live", m=10
)

ASSIGN_CLUSTERS = scoring_query(
    "SELECT point_id, cluster_id, membership FROM pairs WHERE place = 1", "live", m=10
)

CLUSTER_MEMBERS = scoring_query(
    """
    SELECT point_id, source_id, features[1] AS f0, features[2] AS f1, features[3] AS f2,
        features[4] AS f3, features[5] AS f4, features[6] AS f5
    FROM pairs WHERE place = 1 AND cluster_id = 3""",
    "live",
    m=10,
)

TOP_MEMBERSHIPS = scoring_query(
    "SELECT point_id, place, cluster_id, membership FROM pairs WHERE place <= 3",
    "fine",
    m=2,
)

AMBIGUOUS_POINTS = scoring_query(
    """
    SELECT point_id, a.cluster_id AS first_cluster, b.cluster_id AS second_cluster,
        a.membership AS first_membership, b.membership AS second_membership
    FROM pairs a JOIN pairs b USING (point_id)
    WHERE a.place = 1 AND b.place = 2 AND a.membership - b.membership < 0.1""",
    "live",
    m=2,
)

OVERLAPPING_MEMBERS = scoring_query(
    """
    SELECT point_id, cluster_id, membership, (count(*) OVER (PARTITION BY point_id))::INT n_clusters
    FROM pairs WHERE membership >= 0.25""",
    "live",
    m=2,
)

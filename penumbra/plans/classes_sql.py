"""DuckDB reference queries for :mod:`penumbra.plans.classes`."""

from penumbra.plans.common_sql import (
    fit_ctes,
    scoring_query,
    settings,
    cte_query,
    valid,
)

POINTS_WITH_CLASSES = f"""
SELECT * FROM ({valid()}) LEFT JOIN (
    SELECT point_id, min(class_name) AS class_name
    FROM point_labels GROUP BY point_id HAVING count(DISTINCT class_name) = 1) USING (point_id)
"""

LABEL_AGREEMENT = scoring_query(
    """
    SELECT cluster_id, sum(n)::BIGINT AS n_labeled,
        first(class_name ORDER BY n DESC, class_name) AS majority_class, max(n) / sum(n) AS purity,
        (SELECT sum(p * ln(p / (p_cluster * p_class)))
            / nullif(-sum(p * (ln(p_cluster) + ln(p_class))) / 2, 0) FROM cells) AS nmi
    FROM cells GROUP BY cluster_id""",
    "live",
    m=2,
    valid=POINTS_WITH_CLASSES,
    cells="""
    SELECT cluster_id, class_name, count(*) AS n, n / sum(n) OVER () AS p,
        sum(n) OVER (PARTITION BY cluster_id) / sum(n) OVER () AS p_cluster,
        sum(n) OVER (PARTITION BY class_name) / sum(n) OVER () AS p_class
    FROM pairs WHERE place = 1 AND class_name IS NOT NULL GROUP BY 1, 2""",
)

FIT_SEMI_SUPERVISED = cte_query(
    """
    SELECT point_id, centers.class_name, membership
    FROM final_pairs JOIN centers USING (cluster_id) WHERE place = 1 AND own IS NULL""",
    classed=POINTS_WITH_CLASSES,
    centers=f"""
    SELECT 0 AS run, (row_number() OVER (ORDER BY class_name) - 1)::INT AS cluster_id, class_name,
        list(mean ORDER BY i) AS center, {settings(m=2)}
    FROM (
        SELECT class_name, i, avg(features[i]) AS mean
        FROM classed, range(1, 7) dims(i) WHERE class_name IS NOT NULL GROUP BY ALL)
    GROUP BY class_name""",
    valid="""
    SELECT point_id, features, cluster_id AS own
    FROM classed LEFT JOIN centers USING (class_name)""",
    **fit_ctes(
        weight="if(own IS NULL, 1, (own = cluster_id)::INT / pow(membership, m))"
    ),
)

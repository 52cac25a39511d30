"""Check that each transform with a SQL equivalent returns the same rows on edge-case data.

The query plans must also avoid Cartesian products, nested loop joins and row-at-a-time Python UDFs.
"""

import re

import pytest

from penumbra.plans import (
    classes,
    classes_sql,
    diagnostics,
    diagnostics_sql,
    exports,
    exports_sql,
    fitting,
    fitting_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    segments,
    segments_sql,
    selection,
    selection_sql,
    updates,
    updates_sql,
)
from tests.comparing import assert_matches_sql
from tests.samples import get_query_plan

SQL_BY_TRANSFORM = {
    preparation.split_fields: preparation_sql.SPLIT_FIELDS,
    preparation.coerce_features: preparation_sql.COERCE_FEATURES,
    preparation.validate_points: preparation_sql.VALIDATE_POINTS,
    preparation.feature_profile: preparation_sql.FEATURE_PROFILE,
    preparation.format_points: preparation_sql.FORMAT_POINTS,
    preparation.add_vectors: preparation_sql.ADD_VECTORS,
    preparation.scale_vectors: preparation_sql.SCALE_VECTORS,
    preparation.vector_distances: preparation_sql.VECTOR_DISTANCES,
    preparation.impute_missing_features: preparation_sql.IMPUTE_MISSING_FEATURES,
    scoring.center_distances: scoring_sql.CENTER_DISTANCES,
    scoring.memberships: scoring_sql.MEMBERSHIPS,
    scoring.assign_clusters: scoring_sql.ASSIGN_CLUSTERS,
    scoring.cluster_members: scoring_sql.CLUSTER_MEMBERS,
    scoring.top_memberships: scoring_sql.TOP_MEMBERSHIPS,
    scoring.ambiguous_points: scoring_sql.AMBIGUOUS_POINTS,
    scoring.overlapping_members: scoring_sql.OVERLAPPING_MEMBERS,
    updates.weighted_sums: updates_sql.WEIGHTED_SUMS,
    updates.candidate_centers: updates_sql.CANDIDATE_CENTERS,
    updates.update_centers: updates_sql.UPDATE_CENTERS,
    updates.has_converged: updates_sql.HAS_CONVERGED,
    fitting.fit: fitting_sql.FIT,
    fitting.fit_summary: fitting_sql.FIT_SUMMARY,
    fitting.label_changes_by_pass: fitting_sql.LABEL_CHANGES_BY_PASS,
    fitting.fit_to_convergence: fitting_sql.FIT_TO_CONVERGENCE,
    fitting.fit_weighted_points: fitting_sql.FIT_WEIGHTED_POINTS,
    fitting.fit_standardized: fitting_sql.FIT_STANDARDIZED,
    fitting.fit_incomplete_points: fitting_sql.FIT_INCOMPLETE_POINTS,
    fitting.fit_wide_vectors: fitting_sql.FIT_WIDE_VECTORS,
    fitting.fit_many_clusters: fitting_sql.FIT_MANY_CLUSTERS,
    fitting.fit_per_source: fitting_sql.FIT_PER_SOURCE,
    fitting.fit_subclusters: fitting_sql.FIT_SUBCLUSTERS,
    fitting.refit_without_outliers: fitting_sql.REFIT_WITHOUT_OUTLIERS,
    fitting.fit_with_noise_cluster: fitting_sql.FIT_WITH_NOISE_CLUSTER,
    selection.fit_run_settings: selection_sql.FIT_RUN_SETTINGS,
    selection.choose_cluster_count: selection_sql.CHOOSE_CLUSTER_COUNT,
    selection.compare_fuzziness: selection_sql.COMPARE_FUZZINESS,
    selection.best_of_restarts: selection_sql.BEST_OF_RESTARTS,
    selection.validity_indices: selection_sql.VALIDITY_INDICES,
    diagnostics.compare_center_sets: diagnostics_sql.COMPARE_CENTER_SETS,
    diagnostics.cluster_profiles: diagnostics_sql.CLUSTER_PROFILES,
    diagnostics.fuzzy_covariances: diagnostics_sql.FUZZY_COVARIANCES,
    diagnostics.cluster_overlap: diagnostics_sql.CLUSTER_OVERLAP,
    diagnostics.cluster_exemplars: diagnostics_sql.CLUSTER_EXEMPLARS,
    diagnostics.source_membership_mix: diagnostics_sql.SOURCE_MEMBERSHIP_MIX,
    diagnostics.source_transitions: diagnostics_sql.SOURCE_TRANSITIONS,
    diagnostics.distance_outliers: diagnostics_sql.DISTANCE_OUTLIERS,
    diagnostics.flag_novel_points: diagnostics_sql.FLAG_NOVEL_POINTS,
    classes.label_agreement: classes_sql.LABEL_AGREEMENT,
    classes.fit_semi_supervised: classes_sql.FIT_SEMI_SUPERVISED,
    segments.segment_parts: segments_sql.SEGMENT_PARTS,
    segments.segment_customers: segments_sql.SEGMENT_CUSTOMERS,
    exports.write_memberships: exports_sql.WRITE_MEMBERSHIPS,
    exports.write_centers: exports_sql.WRITE_CENTERS,
    exports.write_clusters: exports_sql.WRITE_CLUSTERS,
    exports.cluster_table: exports_sql.CLUSTER_TABLE,
    exports.iteration_snapshots: exports_sql.ITERATION_SNAPSHOTS,
}


@pytest.mark.parametrize("plan", SQL_BY_TRANSFORM)
def test_transform_matches_sql(spark, odd_dir, plan):
    result_df = plan(spark, odd_dir)
    assert_matches_sql(result_df, SQL_BY_TRANSFORM[plan], odd_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result_df)
    )

"""Check that every query expressible in SQL returns the same rows and types as its DuckDB reference SQL."""

import pytest

from fadeout.queries import (
    behaviour,
    behaviour_sql,
    churn,
    churn_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    modelling,
    modelling_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.ingest_json_log: ingestion_sql.JSON_EVENTS,
    ingestion.ingest_delimited_log: ingestion_sql.DELIMITED_EVENTS,
    ingestion.merge_new_events: ingestion_sql.MERGED_LOG,
    ingestion.infer_json_schema: ingestion_sql.JSON_FIELDS,
    ingestion.landing_report: ingestion_sql.LANDING_REPORT,
    ingestion.rejection_reasons: ingestion_sql.REJECTION_REASONS,
    quality.inspect_log: quality_sql.LOG_PROFILE,
    quality.numeric_summary: quality_sql.NUMERIC_SUMMARY,
    quality.column_type_counts: quality_sql.COLUMN_TYPE_COUNTS,
    quality.page_null_patterns: quality_sql.PAGE_NULL_PATTERNS,
    quality.log_rule_violations: quality_sql.RULE_VIOLATIONS,
    quality.blank_user_preview: quality_sql.BLANK_USER_PREVIEW,
    quality.clean_events: quality_sql.CLEAN_EVENTS,
    quality.validate_feature_files: quality_sql.FEATURE_FILE_CHECKS,
    quality.inspect_feature_files: quality_sql.FEATURE_FILE_PROFILES,
    exploration.explore_log: exploration_sql.TOP_VALUES,
    exploration.value_counts: exploration_sql.VALUE_COUNTS,
    exploration.distinct_value_counts: exploration_sql.DISTINCT_VALUE_COUNTS,
    exploration.unique_users_by_attribute: exploration_sql.USERS_BY_ATTRIBUTE,
    exploration.time_parts: exploration_sql.TIME_PARTS,
    exploration.songs_per_hour: exploration_sql.SONGS_PER_HOUR,
    exploration.songs_per_month: exploration_sql.SONGS_PER_MONTH,
    exploration.months_covered: exploration_sql.MONTHS_COVERED,
    exploration.daily_cumulative_share: exploration_sql.DAILY_CUMULATIVE_SHARE,
    exploration.rolling_active_users: exploration_sql.ROLLING_ACTIVE_USERS,
    churn.cancellation_flag_counts: churn_sql.CANCELLATION_FLAG_COUNTS,
    churn.churned_rows: churn_sql.CHURNED_ROWS,
    churn.user_labels: churn_sql.USER_LABELS,
    churn.label_conflicts: churn_sql.LABEL_CONFLICTS,
    churn.churn_label_counts: churn_sql.LABEL_COUNTS,
    churn.churn_kinds: churn_sql.CHURN_KINDS,
    churn.horizon_labels: churn_sql.HORIZON_LABELS,
    churn.split_users: churn_sql.SPLIT_USERS,
    churn.split_events: churn_sql.SPLIT_EVENTS,
    churn.split_summary: churn_sql.SPLIT_SUMMARY,
    churn.weekly_churn_rate: churn_sql.WEEKLY_CHURN_RATE,
    churn.churn_rate_by_segment: churn_sql.CHURN_RATE_BY_SEGMENT,
    churn.cohort_retention: churn_sql.COHORT_RETENTION,
    churn.survival_curve: churn_sql.SURVIVAL_CURVE,
    behaviour.session_summary: behaviour_sql.SESSION_SUMMARY,
    behaviour.plan_funnels: behaviour_sql.PLAN_FUNNELS,
    behaviour.artist_feedback: behaviour_sql.ARTIST_FEEDBACK,
    behaviour.level_periods: behaviour_sql.LEVEL_PERIODS,
    behaviour.page_transitions: behaviour_sql.PAGE_TRANSITIONS,
    behaviour.paths_before_cancellation: behaviour_sql.PATHS_BEFORE_CANCELLATION,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.build_feature_files: features_sql.FEATURE_FILES,
    features.feature_snapshots: features_sql.MONTHLY_SNAPSHOTS,
    features.refresh_feature_store: features_sql.REFRESHED_MATRIX,
    features.session_page_means: features_sql.SESSION_PAGE_MEANS,
    features.submitted_plan_changes: features_sql.SUBMITTED_PLAN_CHANGES,
    features.artists_per_session: features_sql.ARTISTS_PER_SESSION,
    features.level_changes: features_sql.LEVEL_CHANGES,
    features.user_gender: features_sql.USER_GENDER,
    features.time_features: features_sql.TIME_FEATURES,
    features.label_comparison: features_sql.LABEL_COMPARISON,
    features.page_stats_by_label: features_sql.PAGE_STATS_BY_LABEL,
    features.label_outliers: features_sql.LABEL_OUTLIERS,
    features.feature_correlations: features_sql.FEATURE_CORRELATIONS,
    features.auc_by_feature: features_sql.AUC_BY_FEATURE,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    modelling.scaled_features: modelling_sql.SCALED_FEATURES,
    modelling.category_indexes: modelling_sql.CATEGORY_INDEXES,
    modelling.score_naive_bayes: modelling_sql.NAIVE_BAYES_SCORES,
    streams.stream_clean_log: streams_sql.DISTINCT_CLEAN_EVENTS,
    streams.stream_hourly_activity: streams_sql.HOURLY_ACTIVITY,
    streams.stream_user_state: streams_sql.USER_STATE,
    streams.stream_feature_matrix: features_sql.FEATURE_MATRIX,
    streams.stream_visits: streams_sql.VISITS,
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

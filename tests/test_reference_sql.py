"""Each job against its plain reference SQL, on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cohortlens.operators import adoption_sql as A
from cohortlens.operators import engagement_sql as E
from cohortlens.operators import quality_sql as Q
from cohortlens.operators import retention_sql as R
from cohortlens.operators.activity_record import RETENTION_ANY_DAY_SQL
from cohortlens.operators.early_use import EARLY_USE_EFFECT_SQL
from cohortlens.operators.forecast import PLAN_FORECAST_SQL
from cohortlens.operators.funnel import FEATURE_FUNNEL_SQL
from cohortlens.operators.members import CLEAN_MEMBERS_SQL
from cohortlens.operators import subscriptions_sql as S
from cohortlens.plans import jobs
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = {
    "first_use": A.FIRST_USE_SQL,
    "weekly_adoption": A.WEEKLY_ADOPTION_SQL,
    "top_features": A.TOP_FEATURES_SQL,
    "top_feature_trends": A.TOP_FEATURE_TRENDS_SQL,
    "new_vs_repeat": A.NEW_VS_REPEAT_SQL,
    "feature_stickiness": A.FEATURE_STICKINESS_SQL,
    "adoption_by_plan": A.ADOPTION_BY_PLAN_SQL,
    "adoption_by_channel": A.ADOPTION_BY_CHANNEL_SQL,
    "feature_cumulative_adopters": A.FEATURE_CUMULATIVE_ADOPTERS_SQL,
    "adoption_week_over_week": A.ADOPTION_WEEK_OVER_WEEK_SQL,
    "feature_co_usage": A.FEATURE_CO_USAGE_SQL,
    "time_to_first_use": A.TIME_TO_FIRST_USE_SQL,
    "cohort_feature_adoption": A.COHORT_FEATURE_ADOPTION_SQL,
    "feature_repeat_rate": A.FEATURE_REPEAT_RATE_SQL,
    "retention_cohorts": R.RETENTION_COHORTS_SQL,
    "retention_cohorts_rounded": R.RETENTION_COHORTS_ROUNDED_SQL,
    "retention_overall": R.RETENTION_OVERALL_SQL,
    "retention_by_week": R.RETENTION_BY_WEEK_SQL,
    "retention_by_plan": R.RETENTION_BY_PLAN_SQL,
    "retention_by_channel": R.RETENTION_BY_CHANNEL_SQL,
    "retention_heatmap": R.RETENTION_HEATMAP_SQL,
    "retention_curves": R.RETENTION_CURVES_SQL,
    "cohort_churn": R.COHORT_CHURN_SQL,
    "weekly_retention_matrix": R.WEEKLY_RETENTION_MATRIX_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, duck001, CASES[name])



MORE_CASES = {
    "active_users": E.ACTIVE_USERS_SQL,
    "dau_mau_stickiness": E.DAU_MAU_STICKINESS_SQL,
    "session_duration_by_device": E.SESSION_DURATION_BY_DEVICE_SQL,
    "weekly_active_members": E.WEEKLY_ACTIVE_MEMBERS_SQL,
    "feature_penetration": E.FEATURE_PENETRATION_SQL,
    "member_activity_summary": E.MEMBER_ACTIVITY_SUMMARY_SQL,
    "plan_at_signup": S.PLAN_AT_SIGNUP_SQL,
    "retention_by_subscription": S.RETENTION_BY_SUBSCRIPTION_SQL,
    "current_subscription": S.CURRENT_SUBSCRIPTION_SQL,
    "subscription_periods": S.SUBSCRIPTION_PERIODS_SQL,
    "plan_changes": S.PLAN_CHANGES_SQL,
    "lapsed_subscriptions": S.LAPSED_SUBSCRIPTIONS_SQL,
    "check_not_null_adoption": Q.CHECK_NOT_NULL_ADOPTION_SQL,
    "check_unique_adoption": Q.CHECK_UNIQUE_ADOPTION_SQL,
    "check_not_null_retention": Q.CHECK_NOT_NULL_RETENTION_SQL,
    "check_unique_retention": Q.CHECK_UNIQUE_RETENTION_SQL,
    "duplicate_feature_events": Q.DUPLICATE_FEATURE_EVENTS_SQL,
    "orphan_activity": Q.ORPHAN_ACTIVITY_SQL,
    "conflicting_member_rows": Q.CONFLICTING_MEMBER_ROWS_SQL,
    "activity_before_signup": Q.ACTIVITY_BEFORE_SIGNUP_SQL,
    "event_lateness": Q.EVENT_LATENESS_SQL,
    "load_raw_sources": Q.LOAD_RAW_SOURCES_SQL,
    "feature_funnel": FEATURE_FUNNEL_SQL,
    "clean_members": CLEAN_MEMBERS_SQL,
    "retention_any_day": RETENTION_ANY_DAY_SQL,
    "early_use_effect": EARLY_USE_EFFECT_SQL,
    "plan_forecast": PLAN_FORECAST_SQL,
}


@pytest.mark.parametrize("name", sorted(MORE_CASES))
def test_more_jobs_match_reference_sql(spark, sf001, duck001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, duck001, MORE_CASES[name])


@pytest.fixture(scope="module")
def duck_odd():
    return duck_for(data_dir("odd"))


@pytest.mark.parametrize("name", sorted({**CASES, **MORE_CASES}))
def test_dirty_tables_match_reference_sql(spark, duck_odd, name):
    sql = CASES.get(name) or MORE_CASES[name]
    assert_same_rows(getattr(jobs, name)(spark, data_dir("odd")), duck_odd, sql)

"""Physical plan shapes that matter at scale: pruned scans, pushed filters,
no Cartesian or nested-loop joins, no Python in batch jobs, and hash-only
aggregation for weekly adoption."""

from __future__ import annotations

import re

import pytest

from cohortlens.plans import jobs
from tests.conftest import data_dir

BATCH_JOBS = [
    "first_use", "weekly_adoption", "weekly_adoption_approx", "top_features", "top_feature_trends",
    "new_vs_repeat", "feature_stickiness", "adoption_by_plan", "adoption_by_channel",
    "feature_cumulative_adopters", "adoption_week_over_week", "feature_co_usage", "time_to_first_use",
    "cohort_feature_adoption", "feature_repeat_rate", "retention_cohorts", "retention_cohorts_rounded",
    "retention_overall", "retention_by_week", "retention_by_plan", "retention_by_channel",
    "retention_heatmap", "retention_curves", "cohort_churn", "weekly_retention_matrix", "active_users",
    "active_users_approx", "dau_mau_stickiness", "session_duration_by_device",
    "session_duration_quantiles", "weekly_active_members", "feature_penetration",
    "member_activity_summary", "plan_at_signup", "retention_by_subscription", "current_subscription",
    "subscription_periods", "plan_changes", "lapsed_subscriptions", "duplicate_feature_events",
    "orphan_activity", "conflicting_member_rows", "activity_before_signup", "event_lateness",
    "event_payloads", "event_dedup", "event_batches", "insert_id_collisions", "read_events_csv",
    "invalid_export_rows", "export_dry_run", "demo_summary", "load_raw_sources",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_or_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)


def test_weekly_adoption_scan_is_pruned_and_filtered(spark):
    plan = _plan(jobs.weekly_adoption(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("event_name" not in s and "received_at" not in s for s in schemas)
    assert "IsNotNull(member_id)" in plan and "IsNotNull(feature)" in plan
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_retention_has_no_forced_broadcast_of_members(spark):
    df = jobs.retention_cohorts(spark, data_dir("sf0.001"))
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in logical.lower()


def test_event_dedup_is_one_hash_aggregated_shuffle(spark):
    plan = _plan(jobs.event_dedup(spark, data_dir("sf0.001")))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_retention_folds_activity_to_member_days_before_the_join(spark):
    """A member with a large share of activity rows must not reach the
    member_id join as raw rows: distinct member-days are formed first."""
    plan = _plan(jobs.retention_cohorts(spark, data_dir("sf0.001")))
    assert re.search(r"HashAggregate\(keys=\[_a_member_id#\d+L, metric_date#\d+\]", plan), plan

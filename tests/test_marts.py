"""Stored marts: contents, checks, reruns, and the demo summary."""

from __future__ import annotations

import os
from datetime import date

from cohortlens.operators import engagement_sql as E
from cohortlens.plans import jobs
from cohortlens.plans import marts_sql as M
from cohortlens.plans.marts import build_marts, check_report
from tests.conftest import assert_same_rows, rows_of_spark


def test_adoption_mart_is_stored_and_rerun_is_identical(spark, sf001, duck001, scratch):
    base = os.path.join(scratch, "marts-adoption")
    first = rows_of_spark(jobs.build_feature_adoption_mart(spark, sf001, base))
    again = jobs.build_feature_adoption_mart(spark, sf001, base)
    assert rows_of_spark(again) == first
    assert_same_rows(again, duck001, M.BUILD_FEATURE_ADOPTION_MART_SQL)


def test_retention_mart_is_stored(spark, sf001, duck001, scratch):
    base = os.path.join(scratch, "marts-retention")
    assert_same_rows(jobs.build_retention_mart(spark, sf001, base), duck001, M.BUILD_RETENTION_MART_SQL)


def test_build_marts_reports_checks(spark, sf001, duck001, scratch):
    report = jobs.build_marts(spark, sf001, os.path.join(scratch, "marts-both"))
    assert_same_rows(report, duck001, M.BUILD_MARTS_SQL)
    assert os.path.isdir(os.path.join(scratch, "marts-both", "fct_feature_adoption"))


def test_demo_summary(spark, sf001, duck001):
    summary = jobs.demo_summary(spark, sf001)
    assert_same_rows(summary, duck001, M.DEMO_SUMMARY_SQL)
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" parquet") == 3 and "LogicalRDD" not in plan  # each raw table is read once, and nothing is stored


def test_build_marts_replaces_the_last_build_and_reports_repeated_keys(spark, scratch):
    base = os.path.join(scratch, "marts-replaced")
    activity = spark.createDataFrame([(1, date(2024, 1, 8))], "member_id long, metric_date date")
    members = spark.createDataFrame([(1, "free", "web", date(2024, 1, 1))], "member_id long, plan_type string, acquisition_channel string, signup_date date")
    for features in (["run", "swim"], ["row"]):
        events = spark.createDataFrame([(1, f, date(2024, 1, 3)) for f in features], "member_id long, feature string, event_date date")
        report = {r["table_name"]: (r["n_rows"], r["n_failed_checks"]) for r in build_marts(events, members, activity, base).collect()}
        assert report == {"fct_feature_adoption": (len(features), 0), "fct_retention_cohorts": (1, 0)}
    stored = spark.read.parquet(os.path.join(base, "fct_feature_adoption"))
    assert [r["feature"] for r in stored.collect()] == ["row"]
    repeated = check_report(stored.union(stored), "twice", ["feature"], ["week_start", "feature"]).first()
    assert tuple(repeated) == ("twice", 2, 1)


def test_clean_sessions_store_clean_and_quarantine(spark, sf001, duck001, scratch):
    base = os.path.join(scratch, "sessions")
    assert_same_rows(jobs.clean_sessions(spark, sf001, base), duck001, E.CLEAN_SESSIONS_SQL)
    q = spark.read.parquet(os.path.join(base, "sessions_quarantine"))
    reasons = {r["reason"] for r in q.select("reason").distinct().collect()}
    assert reasons <= {"open", "ends_before_start"}
    n_bad = duck001.execute(
        "SELECT count(*) FROM sessions WHERE session_end IS NULL OR session_end < session_start"
    ).fetchall()[0][0]
    assert q.count() == n_bad

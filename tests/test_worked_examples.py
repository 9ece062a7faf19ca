"""Small tables with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from cohortlens.operators.adoption import feature_repeat_rate
from cohortlens.operators.engagement import active_users
from cohortlens.operators.retention import weekly_retention_matrix
from cohortlens.operators.subscriptions import current_subscription, lapsed_subscriptions, plan_at_signup

SUBSCRIPTIONS = "member_id long, plan_type string, start_date date, end_date date, auto_renew boolean"


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_active_users_count_the_trailing_window(spark):
    starts = [(1, datetime(2024, 1, 1, 9)), (1, datetime(2024, 1, 1, 20)), (2, datetime(2024, 1, 2, 9)), (1, datetime(2024, 1, 9, 9)), (None, datetime(2024, 1, 3))]
    got = {r["day"].day: (r["dau"], r["wau"], r["mau"]) for r in active_users(spark.createDataFrame(starts, "member_id long, session_start timestamp")).collect()}
    # The seventh day still sees the first; the eighth no longer does.
    assert got == {1: (1, 1, 1), 2: (1, 2, 2), **{d: (0, 2, 2) for d in range(3, 8)}, 8: (0, 1, 2), 9: (1, 1, 2)}


def test_current_subscription_breaks_ties_by_plan(spark):
    rows = [
        (1, "pro", date(2024, 2, 1), None, True), (1, "basic", date(2024, 2, 1), None, True), (1, "annual", date(2024, 1, 1), None, True),
        (2, "pro", date(2024, 1, 1), date(2024, 1, 31), True), (3, "pro", date(2024, 1, 1), date(2024, 2, 1), False),
    ]
    got = current_subscription(spark.createDataFrame(rows, SUBSCRIPTIONS))
    assert _rows(got, "member_id", "plan_type", "as_of") == {(1, "basic", date(2024, 2, 1)), (3, "pro", date(2024, 2, 1))}


def test_plan_at_signup_is_the_latest_in_force(spark):
    members = spark.createDataFrame([(m, date(2024, 1, 10)) for m in (1, 2, 3)], "member_id long, signup_date date")
    rows = [
        (1, "basic", date(2024, 1, 1), None, True), (1, "pro", date(2024, 1, 10), date(2024, 1, 10), True), (1, "annual", date(2024, 1, 11), None, True),
        (2, "pro", date(2024, 1, 1), date(2024, 1, 9), True),
    ]
    got = plan_at_signup(members, spark.createDataFrame(rows, SUBSCRIPTIONS))
    assert _rows(got, "member_id", "plan_at_signup") == {(1, "pro"), (2, None), (3, None)}


def test_lapsed_subscriptions_look_at_the_latest_only(spark):
    rows = [
        (1, "pro", date(2024, 1, 1), date(2024, 2, 15), False),
        (2, "pro", date(2024, 1, 1), date(2024, 2, 20), False), (2, "pro", date(2024, 3, 1), None, True),
        (3, "pro", date(2024, 1, 5), date(2024, 2, 1), True), (4, "pro", date(2024, 1, 5), date(2024, 2, 29), False),
    ]
    got = lapsed_subscriptions(spark.createDataFrame(rows, SUBSCRIPTIONS))
    assert _rows(got, "month", "plan_type", "n_members") == {(date(2024, 2, 1), "pro", 2)}


def test_retention_matrix_counts_weeks_from_each_signup(spark):
    members = spark.createDataFrame([(1, date(2024, 1, 1)), (2, date(2024, 1, 3))], "member_id long, signup_date date")
    days = [(1, date(2024, 1, 7)), (1, date(2024, 1, 8)), (2, date(2024, 1, 2)), (2, date(2024, 1, 9)), (2, date(2024, 1, 10))]
    got = weekly_retention_matrix(members, spark.createDataFrame(days, "member_id long, metric_date date"))
    week = date(2024, 1, 1)
    assert _rows(got, "cohort_week", "week_number", "cohort_size", "active_members", "rate") == {(week, 0, 2, 2, 1.0), (week, 1, 2, 2, 1.0)}


def test_feature_repeat_rate_needs_use_in_exactly_that_week(spark):
    days = [(1, date(2024, 1, 1)), (1, date(2024, 1, 14)), (2, date(2024, 1, 7)), (2, date(2024, 1, 15)), (3, date(2024, 1, 3)), (3, date(2024, 1, 29))]
    events = spark.createDataFrame([(m, "run", d) for m, d in days], "member_id long, feature string, event_date date")
    got = feature_repeat_rate(events).first()
    assert (got["new_adopters"], got["returned_w1"], got["returned_w4"], got["returned_w12"]) == (3, 1, 1, 0)
    assert got["repeat_rate_w1"] == pytest.approx(1 / 3)

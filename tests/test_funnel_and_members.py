"""Funnels, merged members and the activity record on small tables worked out by hand."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from cohortlens.operators.activity_record import activity_record, retention_any_day
from cohortlens.operators.funnel import feature_funnel
from cohortlens.operators.members import merge_members
from cohortlens.plans import jobs

START = date(2024, 1, 1)


def _day(n):
    return START + timedelta(days=n)


def test_any_way_through_the_steps_counts(spark):
    uses = {
        1: [(0, "a"), (40, "a"), (45, "b"), (70, "c")],  # the first attempt runs out of time, the second one doesn't
        2: [(0, "a"), (10, "a"), (20, "b"), (41, "c")],  # 31 days after the later start
        3: [(5, "a"), (5, "b"), (5, "c")],  # same-day uses are in order
        4: [(0, "b"), (1, "a"), (2, "c")], 5: [(0, "c"), (3, "x")], 6: [(0, "a"), (30, "b")], 7: [(0, "a"), (31, "b")],
    }
    rows = [(m, _day(n), f) for m, own in uses.items() for n, f in own] + [(None, _day(0), "a"), (8, None, "a"), (1, _day(40), "a")]
    events = spark.createDataFrame(rows, "member_id long, event_date date, feature string")
    got = [tuple(r) for r in feature_funnel(events, ("a", "b", "c")).collect()]
    assert got == [(1, "a", 6, 1.0, None), (2, "b", 4, pytest.approx(4 / 6), pytest.approx(4 / 6)), (3, "c", 2, pytest.approx(2 / 6), 0.5)]
    assert [tuple(r) for r in feature_funnel(events.limit(0), ("a", "b")).collect()] == [(1, "a", 0, None, None), (2, "b", 0, None, None)]
    with pytest.raises(ValueError, match="different features"):
        feature_funnel(events, ("a", "a"))


def test_members_take_the_first_known_value_of_each_column(spark):
    rows = [
        (1, " Pro", None, _day(5)), (1, None, "Paid Search", _day(1)), (1, "free", "x", None), (2, "FREE", "organic", _day(0)), (2, "free ", "organic", _day(0)),
        (3, "pro", "b", _day(2)), (3, "free", "a", _day(2)), (4, " ", None, None), (None, "pro", "a", _day(0)),
    ]
    got = merge_members(spark.createDataFrame(rows, "member_id long, plan_type string, acquisition_channel string, signup_date date"))
    assert {tuple(r) for r in got.collect()} == {
        (1, "pro", "paid_search", _day(1), 3, True), (2, "free", "organic", _day(0), 2, False), (3, "free", "a", _day(2), 2, True), (4, None, None, None, 1, False),
    }


def test_members_are_stored_with_rows_to_review(spark, sf001, tmp_path):
    clean = jobs.clean_members(spark, sf001, str(tmp_path))
    apart = spark.read.parquet(str(tmp_path / "members_quarantine")).count()
    assert clean.selectExpr("sum(n_rows)").first()[0] + apart == spark.read.parquet(f"{sf001}/members.parquet").count()
    assert spark.read.parquet(str(tmp_path / "members_review")).count() == clean.where("conflicting").selectExpr("sum(n_rows)").first()[0]


def test_record_serves_days_around_its_periods(spark):
    days = [date(1969, 12, 30), date(1970, 1, 1), date(1970, 3, 5), date(1970, 3, 6), date(1970, 3, 6)]
    activity = spark.createDataFrame([(1, d) for d in days] + [(None, days[0]), (2, None)], "member_id long, metric_date date")
    record = activity_record(activity)
    assert {(r["period"], r["days"]) for r in record.collect()} == {(-1, 1 << 62), (0, 1 - (1 << 63)), (1, 1)}
    members = spark.createDataFrame([(1, None, date(1970, 1, 1)), (2, None, date(1970, 3, 5)), (3, "pro", date(1970, 3, 7))], "member_id long, plan_type string, signup_date date")
    got = {r["day"]: tuple(r)[2:5] for r in retention_any_day(members, record).collect()}
    assert len(got) == 65 and (got[0], got[1], got[2], got[63], got[64]) == ((2, 1, 1), (2, 0, 1), (1, 0, 1), (1, 1, 1), (1, 1, 1))
    assert retention_any_day(members, activity_record(activity.limit(0))).count() == 0

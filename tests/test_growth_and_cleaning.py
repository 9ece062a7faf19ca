"""Growth, early use, survival, conversion and event cleaning on small tables worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from cohortlens.operators.cleaning import split_feature_events
from cohortlens.operators.engagement import growth_accounting, session_frequency
from cohortlens.operators.retention import early_feature_retention
from cohortlens.operators.subscriptions import plan_conversion, subscription_survival
from cohortlens.plans import jobs

SUBSCRIPTIONS = "member_id long, plan_type string, start_date date, end_date date, auto_renew boolean"
MEMBERS, ACTIVITY = "member_id long, signup_date date", "member_id long, metric_date date"


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_growth_keeps_weeks_without_activity(spark):
    days = [(1, date(2024, 1, 1)), (1, date(2024, 1, 2)), (2, date(2024, 1, 7)), (1, date(2024, 1, 8)), (1, date(2024, 1, 29)), (3, date(2024, 1, 30)), (None, date(2024, 2, 20)), (4, None)]
    assert _rows(growth_accounting(spark.createDataFrame(days, ACTIVITY))) == {
        (date(2024, 1, 1), 2, 2, 0, 0, 0), (date(2024, 1, 8), 1, 0, 1, 0, 1), (date(2024, 1, 15), 0, 0, 0, 0, 1),
        (date(2024, 1, 22), 0, 0, 0, 0, 0), (date(2024, 1, 29), 2, 1, 0, 1, 0),
    }
    assert growth_accounting(spark.createDataFrame([], ACTIVITY)).count() == 0


def test_growth_adds_up(spark, sf001):
    weeks = sorted(tuple(r) for r in jobs.growth_accounting(spark, sf001).collect())
    active = {r["week_start"]: r["active_members"] for r in jobs.weekly_active_members(spark, sf001).collect()}
    assert {w[0]: w[1] for w in weeks if w[1]} == active
    for before, (week, now, new, retained, returned, lost) in zip([None, *weeks], weeks):
        assert now == new + retained + returned
        assert before is None or ((week - before[0]).days == 7 and now + lost == before[1] + new + returned)


def test_repeated_session_rows_count_once(spark):
    at = datetime(2024, 1, 3, 9)
    rows = [(1, at, at, "ios"), (1, at, at, "ios"), (1, at, None, "ios"), (2, at, at, "ios"), (2, at, at, None)]
    got = session_frequency(spark.createDataFrame(rows, "member_id long, session_start timestamp, session_end timestamp, device_type string"))
    assert _rows(got) == {(date(2024, 1, 1), "ios", 3, 2, 1.5), (date(2024, 1, 1), None, 1, 1, 1.0)}


def test_early_users_are_set_against_all_others(spark):
    members = spark.createDataFrame([(1, date(2024, 1, 1)), (1, date(2024, 1, 5)), (2, date(2024, 1, 1)), (3, date(2024, 1, 1)), (4, None)], MEMBERS)
    events = spark.createDataFrame(
        [(1, "run", date(2024, 1, 7)), (2, "run", date(2024, 1, 8)), (2, "swim", date(2024, 1, 1)), (9, "run", date(2024, 1, 1)), (3, None, date(2024, 1, 1))],
        "member_id long, feature string, event_date date",
    )
    activity = spark.createDataFrame([(1, date(2024, 1, 29)), (2, date(2024, 2, 2)), (3, date(2024, 2, 3)), (2, date(2024, 3, 29))], ACTIVITY)
    assert _rows(early_feature_retention(members, events, activity)) == {
        ("run", 1, 2, 1, 1, 0, 1, 1.0, 0.5, 0.0, 0.5), ("swim", 1, 2, 1, 1, 1, 0, 1.0, 0.5, 1.0, 0.0),
    }


def test_running_periods_are_at_risk_while_observed(spark):
    start = date(2024, 1, 1)
    rows = [(1, "pro", start, date(2024, 1, 11), True), (2, "pro", start, date(2024, 1, 21), True), (3, "pro", date(2024, 1, 20), None, True), (4, "free", start, None, True)]
    got = subscription_survival(spark.createDataFrame(rows, SUBSCRIPTIONS), date(2024, 2, 1)).orderBy("day").collect()
    assert [tuple(r)[:4] for r in got] == [("pro", 10, 3, 1), ("pro", 20, 1, 1)]
    assert [r["survival"] for r in got] == [pytest.approx(2 / 3), 0.0]


def test_conversion_needs_a_paid_plan_on_the_day(spark):
    members = spark.createDataFrame([(m, date(2024, 1, 2)) for m in (1, 2, 3, 4)], MEMBERS)
    rows = [
        (1, " Free", date(2024, 1, 1), None, True), (1, "PRO ", date(2024, 2, 1), None, True),
        (2, "trial", date(2024, 1, 2), date(2024, 1, 20), False), (2, "pro", date(2024, 1, 21), date(2024, 2, 10), False),
        (3, "pro", date(2024, 1, 1), None, True),
    ]
    assert _rows(plan_conversion(members, spark.createDataFrame(rows, SUBSCRIPTIONS))) == {(date(2024, 1, 1), 2, 2, 1, 1.0, 0.5)}


def test_events_are_unified_and_unusable_rows_set_apart(spark):
    at, later, day = datetime(2024, 1, 3, 9), datetime(2024, 1, 4), date(2024, 1, 3)
    rows = [
        (1, day, " Sleep  Score", "open", later), (1, day, "sleep_score", "open", at), (1, day, "Café", None, at), (1, day, "café", None, at),
        (None, day, "run", "open", at), (1, day, "  ", "open", at), (1, date(1970, 1, 1), "run", "open", at),
        (1, date(2024, 1, 5), "run", "open", at), (1, date(2024, 1, 4), "run", "open", at),
    ]
    clean, quarantine = split_feature_events(
        spark.createDataFrame(rows, "member_id long, event_date date, feature string, event_name string, received_at timestamp")
    )
    assert {tuple(r) for r in clean.select("feature", "event_name", "event_date", "n_copies").collect()} == {
        ("sleep_score", "open", day, 2), ("café", None, day, 2), ("run", "open", date(2024, 1, 4), 1),
    }
    assert clean.where("feature = 'sleep_score'").first()["received_at"] == at
    assert sorted(r["reason"] for r in quarantine.collect()) == ["default_date", "future_date", "missing", "missing"]


def test_every_event_row_is_kept_or_quarantined(spark, sf001, tmp_path):
    clean = jobs.clean_feature_events(spark, sf001, str(tmp_path))
    kept = clean.selectExpr("sum(n_copies)").first()[0]
    apart = spark.read.parquet(str(tmp_path / "feature_events_quarantine")).count()
    assert kept + apart == spark.read.parquet(f"{sf001}/feature_events.parquet").count()
    assert clean.count() == clean.select("member_id", "event_date", "feature", "event_name").distinct().count()

"""Small hand-worked inputs covering the edges: week boundaries, first use
per feature, NULL members, features and dates, duplicate rows, retention
window edges, activity before signup, unknown members and empty cohorts.
2024-01-01 is a Monday."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import percent_label_half_even, ratio_rounded_half_up
from cohortlens.operators import adoption as ad
from cohortlens.operators import quality as qa
from cohortlens.operators import retention as rt

D = dt.date
EVENTS = "member_id bigint, event_date date, feature string, event_name string, received_at timestamp"
MEMBERS = "member_id bigint, plan_type string, acquisition_channel string, signup_date date"
ACTIVITY = "member_id bigint, metric_date date"


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (1, D(2024, 1, 1), "coaching", "open"),
        (1, D(2024, 1, 1), "coaching", "open"),
        (1, D(2024, 1, 7), "coaching", "complete"),
        (1, D(2024, 1, 8), "coaching", "open"),
        (2, D(2024, 1, 10), "coaching", "open"),
        (1, D(2024, 1, 10), "health_goal", "set"),
        (2, D(2024, 1, 24), "coaching", "open"),
        (3, D(2025, 1, 1), "health_goal", "set"),
        (None, D(2024, 1, 2), "coaching", "open"),
        (3, D(2024, 1, 2), None, "open"),
        (4, None, "coaching", "open"),
    ]
    return spark.createDataFrame([(*r, None) for r in rows], EVENTS)


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_weekly_adoption_edges(events):
    got = _rows(ad.weekly_adoption(events), *ad.ADOPTION_COLUMNS)
    want = [
        (D(2024, 1, 1), "coaching", 1, 1, 0),
        (D(2024, 1, 8), "coaching", 2, 1, 1),
        (D(2024, 1, 8), "health_goal", 1, 1, 0),
        (D(2024, 1, 22), "coaching", 1, 0, 1),
        (D(2024, 12, 30), "health_goal", 1, 1, 0),
    ]
    assert [r for r in got if r[0] is not None] == want
    assert [r for r in got if r[0] is None] == [(None, "coaching", 1, 0, 0)]


def test_adoption_rollups(events):
    a = ad.weekly_adoption(events)
    assert _rows(ad.top_features(a), "feature", "total_users", "rank") == [
        ("coaching", 5, 1),
        ("health_goal", 2, 2),
    ]
    assert _rows(ad.new_vs_repeat(a), "week_start", "new_adopters", "repeat_users") == [
        (D(2024, 1, 1), 1, 0),
        (D(2024, 1, 8), 2, 1),
        (D(2024, 1, 22), 0, 1),
        (D(2024, 12, 30), 1, 0),
    ]
    nn = {r["column_name"]: r["n_failures"] for r in qa.check_not_null(a, qa.ADOPTION_REQUIRED).collect()}
    assert nn == {"week_start": 1, "feature": 0, "unique_users": 0}
    assert qa.check_unique(a, qa.ADOPTION_KEYS).count() == 0


def test_adoption_invariants_hold_under_duplication(spark, events):
    a = ad.weekly_adoption(events)
    doubled = ad.weekly_adoption(events.unionByName(events).orderBy(F.rand(7)))
    assert _rows(a, *ad.ADOPTION_COLUMNS) == _rows(doubled, *ad.ADOPTION_COLUMNS)
    bad = a.where(F.col("week_start").isNotNull() & (F.col("unique_users") != F.col("new_adopters") + F.col("repeat_users")))
    assert bad.count() == 0


@pytest.fixture(scope="module")
def retention_inputs(spark):
    members = [
        (1, "free", "organic", D(2024, 1, 1), [6, 6, 28, 88]),
        (2, "free", "organic", D(2024, 1, 3), [8, 33, 93]),
        (3, "free", "organic", D(2024, 1, 7), []),
        (4, "pro", "paid", D(2024, 1, 2), [5, 9, 32, 92]),
        (4, "pro", "paid", D(2024, 1, 2), []),
        (5, "enterprise", "referral", D(2024, 1, 8), [-7, 27, 87]),
        (6, "trial", "social", D(2024, 1, 8), [7]),
        (7, None, "social", D(2024, 1, 9), [30]),
        (None, "pro", "referral", D(2024, 1, 15), []),
    ]
    m = spark.createDataFrame([r[:4] for r in members], MEMBERS)
    act = [(r[0], r[3] + dt.timedelta(days=o)) for r in members for o in r[4]] + [(99, D(2024, 1, 7))]
    return m, spark.createDataFrame(act, ACTIVITY)


def test_retention_cohorts_edges(retention_inputs):
    members, activity = retention_inputs
    cohorts = rt.retention_cohorts_rounded(rt.retention_cohorts(members, activity))
    got = _rows(cohorts, "plan_type", "acquisition_channel", "cohort_week", "cohort_size",
                "active_d7", "active_d30", "active_d90", "retention_d7", "retention_d30", "retention_d90")
    want = [
        ("free", "organic", D(2024, 1, 1), 3, 2, 1, 1, 0.667, 0.333, 0.333),
        ("pro", "paid", D(2024, 1, 1), 1, 0, 1, 1, 0.0, 1.0, 1.0),
        ("enterprise", "referral", D(2024, 1, 8), 1, 0, 0, 0, 0.0, 0.0, 0.0),
        ("trial", "social", D(2024, 1, 8), 1, 1, 0, 0, 1.0, 0.0, 0.0),
        (None, "social", D(2024, 1, 8), 1, 0, 1, 0, 0.0, 1.0, 0.0),
        ("pro", "referral", D(2024, 1, 15), 0, 0, 0, 0, None, None, None),
    ]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_retention_rollups(retention_inputs):
    cohorts = rt.retention_cohorts(*retention_inputs)
    o = rt.retention_overall(cohorts).first()
    assert (o["retention_d7"], o["retention_d30"], o["retention_d90"]) == pytest.approx((3 / 7, 3 / 7, 2 / 7))
    weeks = {r["cohort_week"]: r for r in rt.retention_by_week(cohorts).collect()}
    assert weeks[D(2024, 1, 1)]["retention_d7"] == 0.5 and weeks[D(2024, 1, 1)]["retention_d90"] == 0.5
    assert weeks[D(2024, 1, 8)]["retention_d30"] == pytest.approx(1 / 3) and weeks[D(2024, 1, 8)]["retention_d90"] == 0
    assert weeks[D(2024, 1, 15)]["retention_d7"] is None
    plans = rt.retention_by_plan(cohorts)
    assert sorted(r["plan_type"] for r in plans.collect()) == ["enterprise", "free", "pro", "trial"]
    curves = rt.retention_curves(plans).collect()
    assert len(curves) == 12 and {r["plan_label"] for r in curves} == {"Free", "Pro", "Enterprise"}
    nn = {r["column_name"]: r["n_failures"] for r in qa.check_not_null(cohorts, qa.RETENTION_REQUIRED).collect()}
    assert nn["plan_type"] == 1


def test_exact_rounding_and_labels(spark):
    df = spark.createDataFrame([(201, 400), (1, 3), (1, 8), (3, 8), (0, 0)], "a bigint, n bigint")
    out = df.select(
        ratio_rounded_half_up("a", "n", 3).alias("r"), percent_label_half_even("a", "n").alias("l")
    ).collect()
    assert [r["r"] for r in out] == [0.503, 0.333, 0.125, 0.375, None]
    assert [r["l"] for r in out] == ["50%", "33%", "12%", "38%", None]

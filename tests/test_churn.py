"""Churn scores: outcomes by hand, and ranking of members that a model has not seen."""

from __future__ import annotations

from datetime import date, timedelta

from cohortlens.operators.churn import churn_scores, early_behaviour
from cohortlens.plans import jobs


def _behaviour(spark, members, activity, as_of=None):
    return early_behaviour(
        spark.createDataFrame(members, "member_id long, plan_type string, acquisition_channel string, signup_date date"),
        spark.createDataFrame(activity, "member_id long, metric_date date"),
        spark.createDataFrame([(1, date(2024, 1, 2), "run"), (1, date(2024, 2, 20), "swim")], "member_id long, event_date date, feature string"),
        spark.createDataFrame([], "member_id long, session_start timestamp"),
        as_of,
    )


def test_outcomes_are_known_after_day_92(spark):
    start = date(2024, 1, 1)
    members = [(1, "pro", None, start), (1, "pro", None, start + timedelta(2)), (2, None, "paid", start), (3, "free", "paid", date(2024, 1, 2)), (4, "free", "paid", date(2024, 3, 10)), (None, "free", "paid", start)]
    activity = [(1, start + timedelta(88)), (1, start), (2, start + timedelta(87)), (2, start + timedelta(29)), (2, start + timedelta(29))]
    got = {r["member_id"]: r for r in _behaviour(spark, members, activity, start + timedelta(92)).collect()}
    assert {k: r["churned_d90"] for k, r in got.items()} == {1: False, 2: True, 3: None}
    assert (got[1]["features"], got[2]["days_21_29"], got[2]["last_day"], got[3]["last_day"]) == (1, 1, 30, 0)


def test_scores_without_both_outcomes_are_their_mean(spark, tmp_path):
    members = [(m, "pro", "paid", date(2024, 1, 1)) for m in range(8)]
    scores = churn_scores(_behaviour(spark, members, [(1, date(2024, 12, 1))]), str(tmp_path / "all"))
    assert {r["churn_score"] for r in scores.collect()} == {1.0}
    assert churn_scores(_behaviour(spark, [], []), str(tmp_path / "none")).count() == 0


def test_unseen_members_are_ranked(spark, sf001, tmp_path):
    scores = jobs.churn_scores(spark, sf001, str(tmp_path / "churn"))
    quality = spark.read.parquet(str(tmp_path / "churn" / "ranking_quality")).first()
    print(quality)
    assert scores.count() == scores.select("member_id").distinct().count()
    assert scores.where("churn_score not between 0 and 1 or churn_score is null").count() == 0
    assert quality["members"] == scores.where("churned_d90 is not null").count()
    assert quality["area_under_roc"] >= 0.78
    assert abs(quality["churned_share"] - quality["mean_score"]) < 0.05
    assert (tmp_path / "churn" / "model").exists()

"""Hand-worked results: large cohorts, odd line ends, repeated keys, first and later weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from cohortlens.functions import percent_label_half_even, ratio_rounded_half_up
from cohortlens.operators.adoption import weekly_adoption
from cohortlens.operators.quality import check_unique


def test_rates_of_large_cohorts_round_the_exact_fraction(spark):
    rows = spark.createDataFrame([(667001, 2000003), (201, 400), (1, 8), (3, 0)], "n long, d long")
    got = rows.select(ratio_rounded_half_up("n", "d").alias("r"), percent_label_half_even("n", "d").alias("p")).collect()
    assert [tuple(r) for r in got] == [(0.333, "33%"), (0.503, "50%"), (0.125, "12%"), (None, None)]


def test_repeated_keys_are_found(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "a")], "week int, feature string")
    got = {tuple(r)[:2] for r in check_unique(rows, ["week", "feature"]).select("week", "feature").collect()}
    assert (1, "a") in got and (1, "b") not in got


def test_weekly_adoption_scans_events_once_and_splits_users(spark):
    events = spark.createDataFrame(
        [(1, "run", date(2024, 1, 3)), (1, "run", date(2024, 1, 4)), (1, "run", date(2024, 1, 10)), (2, "run", date(2024, 1, 10)), (3, "run", None)],
        "member_id long, feature string, event_date date",
    )
    got = {tuple(r) for r in weekly_adoption(events).collect()}
    assert got == {(date(2024, 1, 1), "run", 1, 1, 0), (date(2024, 1, 8), "run", 2, 1, 1), (None, "run", 1, 0, 0)}
    plan = weekly_adoption(events.where(F.col("member_id") > 0))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ") == 1

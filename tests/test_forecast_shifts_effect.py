"""Plan forecasts, adoption shifts and effects of early use on small tables made up for the test."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from cohortlens.operators.early_use import early_use_effect
from cohortlens.operators.forecast import plan_forecast
from cohortlens.operators.shifts import MIN_WEEKS, adoption_shifts, level_changes

PERIODS = "member_id long, plan_type string, start_date date, end_date date"


def test_forecast_follows_moves_to_their_end(spark):
    day = lambda m, d=1: date(2024, m, d)
    rows = [
        (1, "free", day(1), day(2, 20)), (1, " Pro", day(2, 21), None),  # free, free, pro, pro
        (2, "free", day(1), day(1, 31)),  # leaves after a month
        (3, "basic", day(1), day(3, 30)), (3, "pro", day(3, 2), day(4, 1)),  # the later start counts
        (4, "new", day(4), None),  # a plan that nobody held before the last month
        (5, "trial", day(1, 2), day(1, 30)), (6, "free", None, None), (7, "free", day(3), day(2)),
    ]
    got = {(r[0], r[1]): r[2] for r in plan_forecast(spark.createDataFrame(rows, PERIODS)).collect()}
    # free: a third each stays, goes to pro and leaves. basic: two of three stay, one goes to pro, which nobody leaves.
    assert got == {
        ("free", "free"): pytest.approx(1.5), ("free", "pro"): None, ("free", "basic"): 0, ("basic", "basic"): pytest.approx(3), ("basic", "pro"): None,
        ("basic", "free"): 0, ("pro", "pro"): None, ("pro", "free"): 0, ("pro", "basic"): 0,
    }
    assert plan_forecast(spark.createDataFrame(rows[5:6], PERIODS)).count() == 0


def _best_cuts(values):
    """All ways to cut the series, tried one by one."""
    n, values = len(values), np.array(values)
    penalty = 1.5 * math.log(n) * np.mean(np.diff(values) ** 2)
    ways = []
    for k in range(max(1, n // MIN_WEEKS)):
        for cuts in combinations(range(1, n), k):
            ends = [0, *cuts, n]
            if k == 0 or min(np.diff(ends)) >= MIN_WEEKS:
                parts = [values[a:b] for a, b in zip(ends, ends[1:])]
                ways.append((round(sum(((x - x.mean()) ** 2).sum() for x in parts) + k * penalty, 12), k, cuts))
    return list(min(ways)[2])


def test_levels_equal_those_found_by_trying_all_ways():
    rng = random.Random(3)
    cut = 0
    for _ in range(60):
        levels = [rng.choice([0.1, 0.3, 0.8]) for _ in range(4)]
        series = [levels[k * 4 // 19] + rng.choice([0, rng.gauss(0, 0.05)]) for k in range(rng.randrange(2, 19))]
        assert level_changes(np.array(series)) == _best_cuts(series)
        cut += len(series) > 8 and bool(_best_cuts(series))
    assert cut > 10
    assert level_changes(np.array([0.5] * 30)) == []


def test_shift_is_found_in_the_week_it_happened(spark):
    monday = date(2024, 1, 1)
    week = lambda k: monday + timedelta(weeks=k, days=k % 7)
    # Ten members use a each week but the eleventh, when nobody uses anything; from the tenth week on, six of them use b, and before that two.
    rows = [(m, "a", week(k)) for k in range(22) if k != 10 for m in range(10)]
    rows += [(m, "b", week(k)) for k in range(22) if k != 10 for m in range(6 if k > 8 else 2)] + [(1, "c", week(3))]
    events = spark.createDataFrame(rows + rows[:50], "member_id long, feature string, event_date date")
    got = [tuple(r) for r in adoption_shifts(events).collect()]
    assert got == [("b", monday + timedelta(weeks=9), pytest.approx(0.2), pytest.approx(0.6), pytest.approx(0.4))]
    assert adoption_shifts(events.limit(0)).count() == 0


def test_early_users_are_compared_within_their_group(spark):
    start = date(2024, 1, 1)
    day = lambda n: start + timedelta(days=n)
    members = spark.createDataFrame(
        [(1, "pro", None, start), (2, "pro", None, start), (3, "pro", None, start), (4, "free", "x", start), (5, "pro", None, day(40)), (6, "pro", None, None)],
        "member_id long, plan_type string, acquisition_channel string, signup_date date",
    )
    activity = [(1, day(30)), (2, day(28)), (2, day(28)), (3, day(33)), (4, day(32)), (5, day(45)), (None, day(2)), (9, day(60)), (1, None)]
    events = [(1, "run", day(6)), (1, "run", day(6)), (3, "run", day(7)), (4, "run", day(0)), (4, "swim", day(0)), (5, "run", day(41)), (2, None, day(1))]
    got = early_use_effect(
        members, spark.createDataFrame(events, "member_id long, feature string, event_date date"), spark.createDataFrame(activity, "member_id long, metric_date date")
    )
    assert {tuple(r) for r in got.collect()} == {("run", 2, 1, 1.0, 0.5, 0.5), ("swim", 1, 0, None, None, None)}

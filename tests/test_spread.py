"""Large tables are dealt to tasks before their rows are grouped, with the same results."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens.functions import spread as sp
from cohortlens.operators.churn import early_behaviour
from cohortlens.operators.early_use import early_use_effect
from tests.conftest import rows_of_spark

DAY = dt.date(2024, 1, 1)


def _tables(spark):
    days = [(m, DAY + dt.timedelta(d)) for m in [*range(30), None] for d in (0, 3, 3, 29, 30 + m if m else 95)]
    activity = spark.createDataFrame(days, "member_id long, metric_date date")
    events = activity.selectExpr("member_id", "metric_date AS event_date", "concat('f', member_id % 3) AS feature", "'open' AS event_name")
    members = spark.createDataFrame([(m, "free", "ads", DAY) for m in range(30)], "member_id long, plan_type string, acquisition_channel string, signup_date date")
    return members, activity, events, activity.selectExpr("member_id", "cast(metric_date AS timestamp) AS session_start")


QUERIES = {
    "early_use_effect": lambda members, activity, events, sessions: early_use_effect(members, events, activity),
    "early_behaviour": lambda members, activity, events, sessions: early_behaviour(members, activity, events, sessions),
}


@pytest.mark.parametrize("name", QUERIES)
def test_rows_of_large_tables_are_dealt_out_first(spark, monkeypatch, name):
    tables = _tables(spark)
    plain = QUERIES[name](*tables)
    monkeypatch.setattr(sp, "ROWS_PER_TASK", 10)
    dealt = QUERIES[name](*tables)
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (plain, dealt)]
    assert ["RepartitionByExpression" in plan for plan in plans] == [False, True]
    assert rows_of_spark(dealt) == rows_of_spark(plain) != []

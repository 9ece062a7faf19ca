"""How long members can be expected to stay on each plan, from the moves between plans month by month."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_start


def monthly_moves(subscriptions: DataFrame) -> DataFrame:
    """plan_type, next_plan and n: how many members were on a plan on the first of a month, and on which one a month later.

    A member's plan on a day is that of the latest start among the periods that
    hold the day; of several, the first in code-point order. Plans are compared
    in lower case without surrounding spaces. next_plan is null for members who
    then have none. The last month only serves as the next of the one before it.
    """
    dated = subscriptions.where(F.col("start_date").isNotNull())
    last = dated.select(month_start(F.max("start_date"))).scalar()
    first_of = F.when(F.dayofmonth("start_date") == 1, F.col("start_date")).otherwise(F.add_months(month_start("start_date"), 1))
    until = F.least(month_start(F.coalesce("end_date", last)), last)
    held = (
        dated.select("member_id", "start_date", "plan_type", first_of.alias("since"), until.alias("until")).where("since <= until")
        .select("member_id", "start_date", "plan_type", F.explode(F.expr("sequence(since, until, interval 1 month)")).alias("month"))
        .groupBy("member_id", "month").agg(F.min(F.struct((-F.unix_date("start_date")).alias("age"), "plan_type"))["plan_type"].alias("plan"))
        .withColumn("plan", F.lower(F.trim("plan")))
    )
    order = Window.partitionBy("member_id").orderBy("month")
    follows = F.lead("month").over(order) == F.add_months("month", 1)
    moves = held.select("month", F.col("plan").alias("plan_type"), F.when(follows, F.lead("plan").over(order)).alias("next_plan"))
    return moves.where(F.col("month") < last).groupBy("plan_type", "next_plan").agg(F.count(F.lit(1)).alias("n"))


def plan_forecast(subscriptions: DataFrame) -> DataFrame:
    """plan_type, later_plan and expected_months: how many months a member now on plan_type will spend on later_plan.

    Month after month, members move as monthly_moves says, and who leaves stays
    away. The present month counts. expected_months is 0 for a plan that is never
    reached, and null if there is no end to it. Members who move to a plan that
    nobody held before the last month count as leaving.

    One task solves the equations: there is a row for each pair of plan names.
    """
    return monthly_moves(subscriptions).groupBy().applyInPandas(_expected_months, "plan_type string, later_plan string, expected_months double")


def _expected_months(moves: pd.DataFrame) -> pd.DataFrame:
    plans = sorted(moves["plan_type"].unique())
    n, at = len(plans), {plan: k for k, plan in enumerate(plans)}
    counts = np.zeros((n, n + 1))
    for plan, later, members in moves.itertuples(index=False):
        counts[at[plan], at.get(later, n)] += members
    chances = counts[:, :n] / counts.sum(axis=1, keepdims=True)
    reached = np.eye(n, dtype=bool) | (counts[:, :n] > 0)
    for k in range(n):
        reached |= reached[:, k:k + 1] & reached[k]
    # A plan is for ever if no way leads from it to leaving.
    ends = (reached & (counts[:, n] > 0)).any(axis=1)
    # Members pass through the other plans, and through those from which they can still get caught, only for some time.
    passing = ends | (reached & ~reached.T).any(axis=1)
    months = np.where(reached, np.nan, 0.0)
    some = np.flatnonzero(passing)
    months[np.ix_(some, some)] = np.where(
        reached[np.ix_(some, some)], np.linalg.inv(np.eye(len(some)) - chances[np.ix_(some, some)]), 0.0
    )
    return pd.DataFrame({
        "plan_type": np.repeat(plans, n), "later_plan": np.tile(plans, n), "expected_months": [None if np.isnan(x) else x for x in months.ravel()],
    })


#: Adds up 6,000 months; members who leave at over one in 200 a month are gone by then.
PLAN_FORECAST_SQL = """
WITH RECURSIVE days AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(start_date)), date_trunc('month', max(start_date)), INTERVAL 1 MONTH)) AS DATE) AS day FROM subscriptions
),
held AS (
    SELECT member_id, day, lower(trim(first(plan_type ORDER BY start_date DESC, plan_type))) AS plan
    FROM subscriptions JOIN days ON start_date <= day AND (end_date IS NULL OR end_date >= day) GROUP BY ALL
),
moves AS (
    SELECT a.plan, b.plan AS later FROM held a LEFT JOIN held b ON b.member_id = a.member_id AND b.day = a.day + INTERVAL 1 MONTH
    WHERE a.day < (SELECT max(day) FROM days)
),
chances AS (SELECT plan, later, count(*) / CAST(sum(count(*)) OVER (PARTITION BY plan) AS DOUBLE) AS p FROM moves GROUP BY plan, later),
plans AS (SELECT DISTINCT plan FROM moves),
ahead AS (
    SELECT a.plan AS origin, b.plan, CASE WHEN a.plan = b.plan THEN 1.0::DOUBLE ELSE 0 END AS p, 0 AS month FROM plans a, plans b
    UNION ALL
    SELECT origin, c.later, sum(a.p * c.p), any_value(month) + 1 FROM ahead a JOIN chances c ON c.plan = a.plan
    WHERE month < 6000 AND c.later IN (SELECT plan FROM plans) GROUP BY origin, c.later
)
SELECT origin AS plan_type, plan AS later_plan, sum(p) AS expected_months FROM ahead GROUP BY origin, plan
"""

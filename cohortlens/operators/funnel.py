"""How far members get through a given order of features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import ratio

#: From pairing a device to joining a challenge.
ONBOARDING_STEPS = ("device_pairing", "step_counter", "workout_plan", "challenge_board")


def feature_funnel(events: DataFrame, steps: tuple[str, ...] = ONBOARDING_STEPS, days: int = 30) -> DataFrame:
    """Members who reach each step: step, feature, members, share_of_first and share_of_previous.

    A member reaches a step with uses of all features up to it whose dates never
    go back, the last at most ``days`` after the first. Any such uses count, also
    after earlier vain attempts, and other features in between don't matter. Every
    step has a row. Features are compared as written; events without member or
    date are ignored.

    A use of step k continues the latest start that has got to step k - 1 so far,
    as no earlier start has more time left. So one running maximum per step,
    all over the same order of each member's uses, finds every way through.
    Uses are folded to one per member, day and step first.
    """
    if len(set(steps)) < max(1, len(steps)):
        raise ValueError("a funnel needs one or more different features")
    number = F.array_position(F.lit(list(steps)), F.col("feature")).cast("int")
    uses = (
        events.where(F.col("feature").isin(*steps) & F.col("member_id").isNotNull() & F.col("event_date").isNotNull())
        .select("member_id", "event_date", number.alias("step")).distinct()
        .withColumn("start", F.when(F.col("step") == 1, F.col("event_date")))
    )
    so_far = Window.partitionBy("member_id").orderBy("event_date", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for step in range(2, len(steps) + 1):
        before = F.max(F.when(F.col("step") == step - 1, F.col("start"))).over(so_far)
        in_time = (F.col("step") == step) & (F.datediff("event_date", "before") <= days)
        uses = uses.withColumn("before", before).withColumn("start", F.when(in_time, F.col("before")).otherwise(F.col("start"))).drop("before")
    reached = uses.where("start is not null").groupBy("member_id").agg(F.max("step").alias("step"))
    counts = reached.agg(*(F.count_if(F.col("step") >= k).alias(f"n{k}") for k in range(1, len(steps) + 1)))
    rows = [
        F.struct(F.lit(k).alias("step"), F.lit(feature).alias("feature"), F.col(f"n{k}").alias("members"), F.col("n1").alias("first"),
                 (F.col(f"n{k - 1}") if k > 1 else F.lit(None).cast("long")).alias("previous"))
        for k, feature in enumerate(steps, 1)
    ]
    return counts.select(F.inline(F.array(*rows))).select(
        "step", "feature", "members", ratio("members", "first").alias("share_of_first"), ratio("members", "previous").alias("share_of_previous")
    )


FEATURE_FUNNEL_SQL = """
WITH u AS (SELECT DISTINCT member_id, event_date AS d, feature AS f FROM feature_events WHERE member_id IS NOT NULL AND event_date IS NOT NULL),
one AS (SELECT member_id, d AS first, d FROM u WHERE f = 'device_pairing'),
two AS (SELECT DISTINCT member_id, first, u.d FROM one JOIN u USING (member_id) WHERE f = 'step_counter' AND u.d BETWEEN one.d AND first + 30),
three AS (SELECT DISTINCT member_id, first, u.d FROM two JOIN u USING (member_id) WHERE f = 'workout_plan' AND u.d BETWEEN two.d AND first + 30),
four AS (SELECT DISTINCT member_id, first, u.d FROM three JOIN u USING (member_id) WHERE f = 'challenge_board' AND u.d BETWEEN three.d AND first + 30),
n AS (
    SELECT 1 AS step, 'device_pairing' AS feature, count(DISTINCT member_id) AS members FROM one
    UNION ALL SELECT 2, 'step_counter', count(DISTINCT member_id) FROM two
    UNION ALL SELECT 3, 'workout_plan', count(DISTINCT member_id) FROM three
    UNION ALL SELECT 4, 'challenge_board', count(DISTINCT member_id) FROM four
)
SELECT step, feature, members, CAST(members AS DOUBLE) / NULLIF(first_value(members) OVER (ORDER BY step), 0) AS share_of_first,
       CAST(members AS DOUBLE) / NULLIF(lag(members) OVER (ORDER BY step), 0) AS share_of_previous
FROM n
"""

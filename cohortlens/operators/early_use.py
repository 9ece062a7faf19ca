"""What early use of a feature does for retention, judged among members who are alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import ratio
from cohortlens.functions.joins import join_null_safe
from cohortlens.functions.spread import spread, tasks_for
from cohortlens.operators.members import MERGED_MEMBERS
from cohortlens.operators.retention import RETENTION_WINDOWS, early_users

#: What like members share: plan, channel and number of active days in the first week.
_TRAITS = ["plan_type", "acquisition_channel", "first_days"]


def _members_with_outcome(members: DataFrame, activity: DataFrame, since: int, until: int) -> DataFrame:
    """Members old enough to be judged, with the number of their active days in the first week, and whether they stayed."""
    latest = activity.select(F.max("metric_date")).scalar()
    judged = members.where(F.col("signup_date") <= F.date_sub(latest, until)).select("member_id", "plan_type", "acquisition_channel", "signup_date")
    age = F.datediff("metric_date", "signup_date")
    tasks = tasks_for(activity)
    active = spread(activity.select("member_id", "metric_date"), tasks, "member_id", "metric_date").distinct()
    days = (
        spread(active, tasks, "member_id").join(judged.select("member_id", "signup_date"), "member_id")
        .where(age.between(0, 6) | age.between(since, until))
        .groupBy("member_id").agg(F.count_if(age <= 6).alias("first_days"), F.bool_or(age >= since).alias("stayed"))
    )
    return judged.join(days, "member_id", "left").withColumns({"first_days": F.coalesce("first_days", F.lit(0)), "stayed": F.coalesce("stayed", F.lit(False))})


def early_use_effect(members: DataFrame, events: DataFrame, activity: DataFrame) -> DataFrame:
    """Per feature, 30-day retention of members who used it in their first week against that of like members who didn't.

    members: a row per member, as merge_members gives them; only those whose
    30-day window is over count. Every early user is compared with all like
    members, so what is compared is groups, not pairs: an early user's like
    members are those of its group who aren't early users themselves. Early users
    without any count in early_users only.
    """
    judged = _members_with_outcome(members, activity, *RETENTION_WINDOWS[30])
    counts = [F.count(F.lit(1)).alias("n"), F.count_if("stayed").alias("stayed")]
    groups = judged.groupBy(*_TRAITS).agg(*(c.alias(f"all_{name}") for c, name in zip(counts, ("n", "stayed"), strict=True)))
    early = early_users(judged, events).join(judged.drop("signup_date"), "member_id").groupBy("feature", *_TRAITS).agg(*counts)
    others = F.col("all_n") - F.col("n")
    like = F.col("n") * ratio(F.col("all_stayed") - F.col("stayed"), others)
    matched = lambda c: F.coalesce(F.sum(F.when(others > 0, F.col(c))), F.lit(0))
    return (
        join_null_safe(early, groups, _TRAITS).groupBy("feature")
        .agg(F.sum("n").alias("early_users"), matched("n").alias("matched_users"), matched("stayed").alias("stayed"), F.sum(like).alias("like_stayed"))
        .select(
            "feature", "early_users", "matched_users",
            ratio("stayed", "matched_users").alias("early_retention"), ratio("like_stayed", "matched_users").alias("like_retention"),
        )
        .withColumn("gain", F.col("early_retention") - F.col("like_retention"))
    )


#: Finds each early user's like members one by one.
EARLY_USE_EFFECT_SQL = MERGED_MEMBERS + """,
days AS (SELECT DISTINCT member_id, metric_date FROM daily_metrics),
judged AS (
    SELECT c.member_id, plan_type, acquisition_channel, signup_date, count(*) FILTER (WHERE metric_date - signup_date BETWEEN 0 AND 6) AS first_days,
           coalesce(bool_or(metric_date - signup_date BETWEEN 28 AND 32), false) AS stayed
    FROM clean c LEFT JOIN days d ON d.member_id = c.member_id
    WHERE signup_date <= (SELECT max(metric_date) FROM daily_metrics) - 32 GROUP BY ALL
),
early AS (
    SELECT DISTINCT feature, j.* FROM judged j JOIN feature_events e ON e.member_id = j.member_id AND event_date - signup_date BETWEEN 0 AND 6
    WHERE feature IS NOT NULL
),
compared AS (
    SELECT e.feature, e.member_id, e.stayed, avg(CAST(o.stayed AS INTEGER)) AS like_stayed
    FROM early e LEFT JOIN judged o ON o.plan_type IS NOT DISTINCT FROM e.plan_type AND o.acquisition_channel IS NOT DISTINCT FROM e.acquisition_channel
        AND o.first_days = e.first_days AND (e.feature, o.member_id) NOT IN (SELECT (feature, member_id) FROM early)
    GROUP BY ALL
)
SELECT feature, count(*) AS early_users, count(like_stayed) AS matched_users,
       avg(CAST(stayed AS INTEGER)) FILTER (WHERE like_stayed IS NOT NULL) AS early_retention, avg(like_stayed) AS like_retention, early_retention - like_retention AS gain
FROM compared GROUP BY feature
"""

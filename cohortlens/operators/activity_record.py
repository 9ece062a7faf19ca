"""Who was active on which day, as bitmaps, and retention for any day read off them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import ratio
from cohortlens.operators.members import MERGED_MEMBERS

#: Days of a bitmap, one for each bit of a BIGINT.
PERIOD_DAYS = 64


def activity_record(activity: DataFrame) -> DataFrame:
    """period, member_id, days and last_day: each member's active days in periods of 64 days.

    Bit k of days stands for day k of the period, which is numbered from
    1970-01-01. Two years of a member's days take at most twelve rows. Rows
    without member or date are left out; repeated rows change nothing.
    """
    day = F.unix_date("metric_date")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(PERIOD_DAYS)))
    return (
        activity.where(F.col("member_id").isNotNull() & F.col("metric_date").isNotNull())
        .groupBy(F.floor(day / PERIOD_DAYS).cast("int").alias("period"), "member_id")
        .agg(F.bit_or(bit).alias("days"), F.max("metric_date").alias("last_day"))
    )


def retention_any_day(members: DataFrame, record: DataFrame, last: int = 90) -> DataFrame:
    """Retention per plan for each day from 0 to last after signup.

    members: one row per member with plan_type and signup_date. record: rows of
    activity_record. Only members old enough on the record's last day count as
    eligible. active_members have a row dated exactly that day, staying_members
    on that day or later. Days without eligible members have no row.

    A member counts as eligible and as staying up to a certain day, so it is
    noted once there and summed up over later days; only active days are listed.
    """
    today = record.select(F.max("last_day")).scalar()
    signed = members.where(F.col("signup_date") <= today).select("member_id", "plan_type", "signup_date")
    periods = record.join(signed, "member_id").where("last_day >= signup_date")
    bits = F.filter(F.sequence(F.lit(0), F.lit(PERIOD_DAYS - 1)), lambda k: F.getbit("days", k) == 1)
    since = F.transform(bits, lambda k: F.col("period") * PERIOD_DAYS + k - F.unix_date("signup_date"))
    in_reach = F.col("period") * PERIOD_DAYS - F.unix_date("signup_date") <= last
    active = periods.where(in_reach).select("plan_type", F.explode(since).alias("day")).where(F.col("day").between(0, last)).groupBy("plan_type", "day").agg(F.count(F.lit(1)).alias("active"))
    stays = periods.groupBy("member_id", "plan_type", "signup_date").agg(F.max("last_day").alias("last_day")).groupBy(
        "plan_type", F.least(F.datediff("last_day", "signup_date"), F.lit(last)).alias("day")).agg(F.count(F.lit(1)).alias("staying"))
    ages = signed.groupBy("plan_type", F.least(F.datediff(today, "signup_date"), F.lit(last)).alias("day")).agg(F.count(F.lit(1)).alias("eligible"))
    every_day = ages.select("plan_type").distinct().select("plan_type", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("day"))
    counts = (
        every_day.unionByName(ages, True).unionByName(active, True).unionByName(stays, True)
        .groupBy("plan_type", "day").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("eligible", "active", "staying")))
    )
    later = Window.partitionBy("plan_type").orderBy(F.desc("day"))
    return (
        counts.select("plan_type", "day", F.sum("eligible").over(later).alias("eligible_members"), F.col("active").alias("active_members"), F.sum("staying").over(later).alias("staying_members"))
        .where("eligible_members > 0")
        .withColumns({"retention": ratio("active_members", "eligible_members"), "staying_rate": ratio("staying_members", "eligible_members")})
    )


RETENTION_ANY_DAY_SQL = MERGED_MEMBERS + """,
a AS (SELECT DISTINCT member_id, metric_date FROM daily_metrics WHERE member_id IS NOT NULL AND metric_date IS NOT NULL),
asked AS (
    SELECT plan_type, n.day, member_id, signup_date + n.day AS on_day
    FROM clean, (SELECT CAST(range AS INTEGER) AS day FROM range(91)) n
    WHERE signup_date + n.day <= (SELECT max(metric_date) FROM a)
),
met AS (
    SELECT q.plan_type, q.day, q.member_id, coalesce(bool_or(a.metric_date = q.on_day), false) AS active, coalesce(bool_or(a.metric_date >= q.on_day), false) AS staying
    FROM asked q LEFT JOIN a ON a.member_id = q.member_id AND a.metric_date >= q.on_day
    GROUP BY ALL
)
SELECT plan_type, day, count(*) AS eligible_members, count(*) FILTER (WHERE active) AS active_members, count(*) FILTER (WHERE staying) AS staying_members,
       CAST(active_members AS DOUBLE) / eligible_members AS retention, CAST(staying_members AS DOUBLE) / eligible_members AS staying_rate
FROM met GROUP BY plan_type, day
"""

"""Subscriptions: plan in force on a date, merged periods, plan changes and
lapses. Work is keyed by member. Ordered windows run only over rows already
folded to one per member and calendar day, and first-row picks are
row_number() = 1 filters, which Spark limits per member before the shuffle,
so a member with very many subscription rows does not pin one task."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import month_start, ratio, week_start
from cohortlens.operators.retention import RETENTION_WINDOWS, retention_cohorts


def plan_on(dates: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The plan in force for each distinct (member_id, date), NULL if none is.

    In force: start on or before the date, end NULL or on or after it. The
    latest start wins, ties to the plan first in code-point order.
    """
    keys = dates.where(F.col("member_id").isNotNull()).select("member_id", "date").distinct()
    # whether a (member, plan, start) has a row in force on a date depends
    # only on its furthest end, so rows fold to one per key (map-side)
    # before the member_id join; an open end reaches every date
    subs = (
        subscriptions.where(F.col("start_date").isNotNull())
        .groupBy(F.col("member_id").alias("s_member_id"), "plan_type", "start_date")
        .agg(F.max(F.coalesce("end_date", F.lit(dt.date(9999, 12, 31)))).alias("reach"))
    )
    cond = (keys.member_id == subs.s_member_id) & (subs.start_date <= keys.date) & (subs.reach >= keys.date)
    order = F.when(
        F.col("start_date").isNotNull(),
        F.struct(F.negative(F.unix_date("start_date")).alias("s"), F.col("plan_type").alias("p")),
    )
    return keys.join(subs, cond, "left").groupBy("member_id", "date").agg(F.min_by("plan_type", order).alias("plan"))


def plan_at_signup(members: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """The plan in force on each member's signup date."""
    signups = members.select("member_id", F.col("signup_date").alias("date"))
    return plan_on(signups, subscriptions).toDF("member_id", "signup_date", "plan_at_signup")


def retention_by_subscription(
    members: DataFrame, activity: DataFrame, subscriptions: DataFrame, windows=RETENTION_WINDOWS
) -> DataFrame:
    """Cohort retention grouped by the plan in force at signup and channel."""
    pas = plan_at_signup(members, subscriptions)
    rows = members.join(pas, ["member_id", "signup_date"], "left")
    return retention_cohorts(rows, activity, by=("plan_at_signup", "acquisition_channel"), windows=windows)


def _latest_first(*extra):
    return (
        F.desc("start_date"),
        F.asc("plan_type"),
        F.col("end_date").isNull().desc(),
        F.desc("end_date"),
        F.desc_nulls_last("auto_renew"),
        *extra,
    )


def current_subscription(subscriptions: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Each member's subscription in force on ``as_of`` (default: the latest
    start date in the table, evaluated as a scalar subquery)."""
    as_of_col = (
        F.lit(as_of).cast("date")
        if as_of is not None
        else subscriptions.select(F.max("start_date")).scalar()
    )
    inforce = subscriptions.where(
        (F.col("start_date") <= as_of_col)
        & (F.col("end_date").isNull() | (F.col("end_date") >= as_of_col))
    )
    pick = Window.partitionBy("member_id").orderBy(*_latest_first())
    return (
        inforce.withColumn("_rn", F.row_number().over(pick))
        .where(F.col("_rn") == 1)
        .select("member_id", "plan_type", "start_date", "end_date", "auto_renew", as_of_col.alias("as_of"))
    )


def subscription_periods(subscriptions: DataFrame) -> DataFrame:
    """Chain overlapping or touching updates of one member and plan into
    continuous periods (gaps-and-islands over a running maximum end date).

    Rows sharing a start date always land in one period (each reaches at
    least its own start), so they are first folded to one row per
    (member, plan, start date) by hash aggregation. The ordered window then
    holds at most one row per calendar day of a member and plan, however
    many updates a single member has.
    """
    rows = subscriptions.where(
        F.col("start_date").isNotNull()
        & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    ).distinct()
    open_end = F.lit(dt.date(9999, 12, 31))
    days = rows.groupBy("member_id", "plan_type", "start_date").agg(
        F.max(F.coalesce("end_date", open_end)).alias("_reach"),
        F.max("end_date").alias("_last_end"),
        F.bool_or(F.col("end_date").isNull()).alias("_open"),
        F.count(F.lit(1)).alias("_n"),
    )
    w = Window.partitionBy("member_id", "plan_type").orderBy("start_date")
    prev_reach = F.max("_reach").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = days.withColumn(
        "_new", (prev_reach.isNull() | (F.datediff("start_date", prev_reach) > 1)).cast("int")
    )
    numbered = flagged.withColumn(
        "_period", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("member_id", "plan_type", "_period").agg(
        F.min("start_date").alias("period_start"),
        F.when(F.bool_or("_open"), F.lit(None).cast("date")).otherwise(F.max("_last_end")).alias("period_end"),
        F.sum("_n").cast("bigint").alias("n_rows"),
    ).drop("_period")


def plan_changes(subscriptions: DataFrame) -> DataFrame:
    """Monthly counts of changes between consecutive plans of a member.

    A member's distinct rows are ordered by start date, then plan (NULL
    first); each neighbour pair with two different non-NULL plans is a change
    dated at the later row. Per (member, start date) the distinct plans are
    gathered in order (bounded by the plan list), which yields the changes
    inside that day; the change into a day comes from the previous day's
    last plan, a window over at most one row per calendar day of a member.
    """
    days = (
        subscriptions.where(F.col("start_date").isNotNull())
        .groupBy("member_id", "start_date")
        .agg(
            F.sort_array(F.collect_set("plan_type")).alias("_plans"),
            F.bool_or(F.col("plan_type").isNull()).alias("_has_null"),
        )
    )
    first = F.when(~F.col("_has_null"), F.get(F.col("_plans"), 0))
    last = F.try_element_at(F.col("_plans"), F.lit(-1))
    w = Window.partitionBy("member_id").orderBy("start_date")
    n_pairs = F.greatest(F.size("_plans") - 1, F.lit(0))
    # the change into the day, then the changes inside it
    pairs = F.concat(
        F.array(F.struct(F.col("_prev_last").alias("from_plan"), first.alias("to_plan"))),
        F.arrays_zip(
            F.slice("_plans", 1, n_pairs).alias("from_plan"),
            F.slice("_plans", 2, n_pairs).alias("to_plan"),
        ),
    )
    changes = days.withColumn("_prev_last", F.lag(last).over(w)).select("start_date", F.inline(pairs))
    return (
        changes.where(
            F.col("from_plan").isNotNull() & F.col("to_plan").isNotNull() & (F.col("from_plan") != F.col("to_plan"))
        )
        .groupBy(month_start("start_date").alias("month"), "from_plan", "to_plan")
        .agg(F.count(F.lit(1)).alias("n_changes"))
    )


def lapsed_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Members whose latest subscription ended without auto-renewal, per
    month of the end date and plan."""
    pick = Window.partitionBy("member_id").orderBy(*_latest_first())
    latest = (
        subscriptions.where(F.col("start_date").isNotNull())
        .withColumn("_rn", F.row_number().over(pick))
        .where(F.col("_rn") == 1)
    )
    return (
        latest.where(F.col("end_date").isNotNull() & (F.col("auto_renew") == F.lit(False)))
        .groupBy(month_start("end_date").alias("month"), "plan_type")
        .agg(F.count(F.lit(1)).alias("n_members"))
    )


def subscription_survival(subscriptions: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Kaplan-Meier survival of subscription periods, per plan and day at which one ended.

    Periods still running on ``as_of`` (default: the latest start date in the
    table) count as observed until then. Windows run over one row per plan and
    length in days.
    """
    today = F.lit(as_of).cast("date") if as_of is not None else subscriptions.select(F.max("start_date")).scalar()
    over = F.coalesce(F.col("period_end") < today, F.lit(False))
    lengths = (
        subscription_periods(subscriptions)
        .where(F.col("period_start") <= today)
        .groupBy("plan_type", F.datediff(F.when(over, F.col("period_end")).otherwise(today), "period_start").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(over).alias("ended"))
    )
    by_day = Window.partitionBy("plan_type").orderBy("day")
    longer = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shorter = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lengths.withColumn("at_risk", F.sum("n").over(longer))
        .where("ended > 0")
        .withColumn("survival", F.product((F.col("at_risk") - F.col("ended")) / F.col("at_risk")).over(shorter))
        .select("plan_type", "day", "at_risk", "ended", "survival")
    )


STARTER_PLANS = ("free", "trial")
PAID_PLANS = ("pro", "enterprise")


def plan_conversion(members: DataFrame, subscriptions: DataFrame, horizons: tuple[int, ...] = (30, 90)) -> DataFrame:
    """Share of each signup week's free and trial members on a paid plan some days later.

    Plans are those in force by the subscriptions, compared without case and
    surrounding spaces. Members without a plan on the later day are not paid.
    """
    signups = members.where(F.col("member_id").isNotNull() & F.col("signup_date").isNotNull()).select("member_id", "signup_date").distinct()
    days = F.explode(F.array(*[F.lit(n) for n in (0, *horizons)])).alias("days")
    asked = signups.select("member_id", "signup_date", days).withColumn("date", F.date_add("signup_date", F.col("days")))
    plan = F.lower(F.trim("plan"))
    found = (
        asked.join(plan_on(asked, subscriptions), ["member_id", "date"])
        .groupBy("member_id", "signup_date")
        .agg(
            F.bool_or((F.col("days") == 0) & plan.isin(*STARTER_PLANS)).alias("starts"),
            *[F.bool_or((F.col("days") == n) & plan.isin(*PAID_PLANS)).alias(f"d{n}") for n in horizons],
        )
        .where("starts")
    )
    return (
        found.groupBy(week_start("signup_date").alias("cohort_week"), "member_id")
        .agg(*[F.bool_or(f"d{n}").alias(f"d{n}") for n in horizons])
        .groupBy("cohort_week")
        .agg(F.count(F.lit(1)).alias("starters"), *[F.count_if(f"d{n}").alias(f"paid_d{n}") for n in horizons])
        .select("*", *[ratio(f"paid_d{n}", "starters").alias(f"conversion_d{n}") for n in horizons])
    )

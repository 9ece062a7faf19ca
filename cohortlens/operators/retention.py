"""Point-in-time retention per signup cohort, and its rollups.

Plan shape. Activity is first reduced to distinct (member_id, date) rows,
a hash aggregation combined map-side and partitioned on both columns, so a
member holding a large share of all rows is folded to at most one row per
day and spread by date before anything is keyed by member alone. Member
rows are then left-joined to those days on member_id with the span of all
windows (days 6 to 92 after that row's signup) in the join condition, so at
most 13 activity days per member row survive the join and inactive members
stay. Both join sides are hash-partitioned on member_id, so the per-member
flags reduce without another shuffle; only the final per-cohort counts move,
partially aggregated. All aggregation is hash-based. Nothing is broadcast by force:
members grow with the data, and adaptive execution converts the join at run
time when a side is measured small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import (
    percent_label_half_even,
    ratio,
    ratio_rounded_half_up,
    week_start,
)
from cohortlens.functions.spread import spread, tasks_for

# Retention horizons in days after signup, with their inclusive activity windows.
RETENTION_WINDOWS: dict[int, tuple[int, int]] = {7: (6, 8), 30: (28, 32), 90: (88, 92)}

COHORT_KEYS = ("plan_type", "acquisition_channel")

# Plans drawn as curves, and the days plotted for each.
CURVE_PLANS = ("free", "pro", "enterprise")


def active_dates(activity: DataFrame) -> DataFrame:
    """member_id with the set of its active dates (NULL ids and dates dropped)."""
    return (
        activity.where(F.col("member_id").isNotNull() & F.col("metric_date").isNotNull())
        .groupBy("member_id")
        .agg(F.collect_set("metric_date").alias("active_dates"))
    )


def member_retention_flags(
    members: DataFrame,
    activity: DataFrame,
    by=COHORT_KEYS,
    windows=RETENTION_WINDOWS,
) -> DataFrame:
    """One row per cohort group and member with a flag per horizon.

    A member row is active at horizon N when any activity date lies inside the
    window after that row's own signup date; a member repeated within a group
    is active if any of its rows is. NULL member ids stay as one row per group
    so that a group of only NULL ids still exists (with size 0).
    """
    by = list(by)
    lo = min(w[0] for w in windows.values())
    hi = max(w[1] for w in windows.values())
    # distinct member-days, combined map-side and hashed on both columns, so
    # repeated rows of a hot member are folded and spread before the join
    act = (
        activity.where(F.col("member_id").isNotNull() & F.col("metric_date").isNotNull())
        .select(F.col("member_id").alias("_a_member_id"), "metric_date")
        .distinct()
    )
    rows = members.select("member_id", *by, "signup_date")
    offset = F.datediff("metric_date", "signup_date")
    joined = rows.join(
        act, (F.col("member_id") == F.col("_a_member_id")) & offset.between(lo, hi), "left"
    )
    flagged = joined.select(
        "member_id",
        *by,
        week_start("signup_date").alias("cohort_week"),
        *[offset.between(a, b).alias(f"d{n}") for n, (a, b) in windows.items()],
    )
    return flagged.groupBy(*by, "cohort_week", "member_id").agg(
        *[F.bool_or(f"d{n}").alias(f"d{n}") for n in windows]
    )


def _rates(windows, rounded_digits=None):
    out = []
    for n in windows:
        if rounded_digits is None:
            out.append(ratio(f"active_d{n}", "cohort_size").alias(f"retention_d{n}"))
        else:
            out.append(
                ratio_rounded_half_up(f"active_d{n}", "cohort_size", rounded_digits).alias(
                    f"retention_d{n}"
                )
            )
    return out


def retention_cohorts(
    members: DataFrame,
    activity: DataFrame,
    by=COHORT_KEYS,
    windows=RETENTION_WINDOWS,
) -> DataFrame:
    """Cohort size, members active in each window, and their unrounded share,
    per ``by`` keys and signup week (NULL keys form their own groups)."""
    by = list(by)
    flags = member_retention_flags(members, activity, by, windows)
    counts = flags.groupBy(*by, "cohort_week").agg(
        F.count("member_id").alias("cohort_size"),
        *[F.count_if(F.col(f"d{n}")).alias(f"active_d{n}") for n in windows],
    )
    return counts.select(
        *by,
        "cohort_week",
        "cohort_size",
        *[f"active_d{n}" for n in windows],
        *_rates(windows),
    )


def retention_cohorts_rounded(cohorts: DataFrame, digits: int = 3, windows=RETENTION_WINDOWS) -> DataFrame:
    """Cohort table with rates rounded half up on the exact fraction, ordered
    by cohort week with NULL weeks last."""
    keep = [c for c in cohorts.columns if not c.startswith("retention_d")]
    return cohorts.select(*keep, *_rates(windows, digits)).orderBy(F.asc_nulls_last("cohort_week"))


def retention_rollup(cohorts: DataFrame, by=(), windows=RETENTION_WINDOWS, drop_null_keys=True) -> DataFrame:
    """Pool cohorts by ``by`` keys: sum sizes and active counts, then divide
    the sums (never an average of rates). NULL keys are dropped unless asked."""
    by = list(by)
    src = cohorts
    if by and drop_null_keys:
        for k in by:
            src = src.where(F.col(k).isNotNull())
    sums = [
        F.sum("cohort_size").cast("bigint").alias("cohort_size"),
        *[F.sum(f"active_d{n}").cast("bigint").alias(f"active_d{n}") for n in windows],
    ]
    pooled = src.groupBy(*by).agg(*sums) if by else src.agg(*sums)
    return pooled.select(
        *by, "cohort_size", *[f"active_d{n}" for n in windows], *_rates(windows)
    )


def retention_overall(cohorts: DataFrame) -> DataFrame:
    """Pooled retention over every cohort, NULL-keyed groups included."""
    return retention_rollup(cohorts, ())


def retention_by_week(cohorts: DataFrame) -> DataFrame:
    return retention_rollup(cohorts, ("cohort_week",))


def retention_by_plan(cohorts: DataFrame) -> DataFrame:
    return retention_rollup(cohorts, ("plan_type",))


def retention_by_channel(cohorts: DataFrame) -> DataFrame:
    return retention_rollup(cohorts, ("acquisition_channel",))


def retention_heatmap(by_week: DataFrame, n_weeks: int = 20, windows=RETENTION_WINDOWS) -> DataFrame:
    """One labelled cell per horizon for the earliest ``n_weeks`` signup weeks."""
    earliest = by_week.orderBy("cohort_week").limit(n_weeks)
    cells = F.array(
        *[
            F.struct(
                F.lit(f"D{n}").alias("horizon"),
                F.col(f"retention_d{n}").alias("rate"),
                percent_label_half_even(f"active_d{n}", "cohort_size").alias("rate_label"),
            )
            for n in windows
        ]
    )
    return earliest.select(
        "cohort_week",
        F.date_format("cohort_week", "yyyy-MM-dd").alias("week_label"),
        F.inline(cells),
    ).select("cohort_week", "week_label", "horizon", "rate", "rate_label")


def retention_curves(by_plan: DataFrame, plans=CURVE_PLANS, windows=RETENTION_WINDOWS) -> DataFrame:
    """Curve points per listed plan: day 0 at 1.0, then each horizon's rate."""
    points = F.array(
        F.struct(F.lit(0).alias("day"), F.lit(1.0).alias("rate")),
        *[F.struct(F.lit(n).alias("day"), F.col(f"retention_d{n}").alias("rate")) for n in windows],
    )
    label = F.concat(F.upper(F.substring("plan_type", 1, 1)), F.substr("plan_type", F.lit(2)))
    return by_plan.where(F.col("plan_type").isin(list(plans))).select(
        "plan_type", label.alias("plan_label"), F.inline(points)
    )


def cohort_churn(cohorts: DataFrame, by=COHORT_KEYS, windows=RETENTION_WINDOWS) -> DataFrame:
    """Members of each cohort not active in each window, and their share."""
    by = list(by)
    churned = [(F.col("cohort_size") - F.col(f"active_d{n}")).alias(f"churned_d{n}") for n in windows]
    base = cohorts.select(*by, "cohort_week", "cohort_size", *churned)
    return base.select(
        *by,
        "cohort_week",
        "cohort_size",
        *[f"churned_d{n}" for n in windows],
        *[ratio(f"churned_d{n}", "cohort_size").alias(f"churn_d{n}") for n in windows],
    )


def weekly_retention_matrix(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Share of each signup-week cohort active in each week since signup.

    week_number counts from each member row's own signup date; activity before
    signup is ignored. The per-member reduction runs on the member_id
    partitioning of the join, so only the final counts shuffle.
    """
    rows = (
        members.where(F.col("member_id").isNotNull() & F.col("signup_date").isNotNull())
        .select("member_id", "signup_date", week_start("signup_date").alias("cohort_week"))
    )
    sizes = rows.select("member_id", "cohort_week").distinct().groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    weeks = F.array_distinct(
        F.transform(
            F.filter("active_dates", lambda d: d >= F.col("signup_date")),
            lambda d: F.floor(F.datediff(d, F.col("signup_date")) / 7).cast("int"),
        )
    )
    active = (
        rows.join(active_dates(activity), "member_id")
        .select("member_id", "cohort_week", F.explode(weeks).alias("week_number"))
        .distinct()
        .groupBy("cohort_week", "week_number")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    return active.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_number",
        "cohort_size",
        "active_members",
        ratio("active_members", "cohort_size").alias("rate"),
    )


def early_users(signups: DataFrame, events: DataFrame, first_days: int = 7) -> DataFrame:
    """member_id and feature: who used which feature within first_days of signup, the day itself included."""
    uses = events.where(F.col("feature").isNotNull()).select("member_id", "feature", "event_date")
    tasks = tasks_for(uses)
    return (
        spread(spread(uses, tasks, *uses.columns).distinct(), tasks, "member_id")
        .join(signups.select("member_id", "signup_date"), "member_id")
        .where(F.datediff("event_date", "signup_date").between(0, first_days - 1))
        .select("member_id", "feature")
        .distinct()
    )


def early_feature_retention(
    members: DataFrame, events: DataFrame, activity: DataFrame, first_days: int = 7, horizons: tuple[int, ...] = (30, 90)
) -> DataFrame:
    """Per feature, retention of members who used it in their first days against that of all others.

    A member counts from its earliest signup. Members too young for a horizon
    count as not active there.
    """
    known = members.where(F.col("member_id").isNotNull() & F.col("signup_date").isNotNull())
    signups = known.groupBy("member_id").agg(F.min("signup_date").alias("signup_date"))
    flags = member_retention_flags(signups, activity, by=[], windows={n: RETENTION_WINDOWS[n] for n in horizons})
    sums = [F.count(F.lit(1)).alias("n"), *[F.count_if(f"d{n}").alias(f"d{n}") for n in horizons]]
    total = flags.agg(*sums).select(F.struct("*")).scalar()
    counted = early_users(signups, events, first_days).join(flags, "member_id").groupBy("feature").agg(*sums).withColumn("total", total)
    return counted.select(
        "feature",
        F.col("n").alias("early_users"),
        (F.col("total.n") - F.col("n")).alias("other_members"),
        *[c for n in horizons for c in (F.col(f"d{n}").alias(f"early_active_d{n}"), (F.col(f"total.d{n}") - F.col(f"d{n}")).alias(f"other_active_d{n}"))],
    ).select(
        "*",
        *[ratio(f"{who}_active_d{n}", of).alias(f"{who}_retention_d{n}") for n in horizons for who, of in (("early", "early_users"), ("other", "other_members"))],
    )

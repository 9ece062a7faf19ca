"""Engagement: active members over sliding windows, sessions and profiles.

Sliding-window distinct counts (weekly and monthly active members) are
computed without replicating member-days into every window they touch. Each
member's active days are folded into islands whose covered ranges overlap, so
a member contributes +1 where coverage starts and -1 where it ends; a running
sum over the calendar then gives the exact distinct count per day. Work is
linear in member-days, and only the per-day deltas (bounded by the calendar)
are summed on one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import month_start, ratio, week_start

# Trailing window lengths in days for daily, weekly and monthly active members.
ACTIVE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def member_day_sets(sessions: DataFrame) -> DataFrame:
    """member_id with the sorted distinct UTC dates of its session starts."""
    return (
        sessions.where(F.col("member_id").isNotNull() & F.col("session_start").isNotNull())
        .select("member_id", F.to_date("session_start").alias("day"))
        .groupBy("member_id")
        .agg(F.array_sort(F.collect_set("day")).alias("days"))
    )


def _calendar(per_member: DataFrame) -> DataFrame:
    bounds = per_member.agg(
        F.min(F.element_at("days", 1)).alias("lo"), F.max(F.element_at("days", -1)).alias("hi")
    )
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))


def _coverage_deltas(per_member: DataFrame, windows: dict[str, int]) -> DataFrame:
    """Per day, the change in the number of members covered by each window."""
    exploded = per_member.select(
        F.posexplode("days").alias("pos", "day"), "days"
    ).select(
        "day",
        F.get(F.col("days"), F.col("pos") - 1).alias("prev"),
        F.get(F.col("days"), F.col("pos") + 1).alias("next"),
    )
    events = []
    names = list(windows)
    for name, span in windows.items():
        starts = F.col("prev").isNull() | (F.datediff("day", "prev") > span)
        ends = F.col("next").isNull() | (F.datediff("next", "day") > span)
        for cond, at, sign in ((starts, F.col("day"), 1), (ends, F.date_add("day", span), -1)):
            fields = [at.alias("at")] + [
                F.lit(sign if n == name else 0).alias(n) for n in names
            ]
            events.append(F.when(cond, F.struct(*fields)))
    return (
        exploded.select(F.inline(F.filter(F.array(*events), lambda e: e.isNotNull())))
        .groupBy("at")
        .agg(*[F.sum(n).alias(n) for n in names])
    )


def active_users(sessions: DataFrame, windows: dict[str, int] = ACTIVE_WINDOWS) -> DataFrame:
    """Daily, weekly and monthly active members for every day of the range.

    A member counts on day t in a window of length L when it started a
    session on one of the days t-L+1 .. t. Days without sessions are kept.
    """
    per_member = member_day_sets(sessions)
    deltas = _coverage_deltas(per_member, windows)
    days = _calendar(per_member)
    # one row per calendar day; the range is bounded by the calendar, not the data
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(deltas.withColumnRenamed("at", "day"), "day", "left").select(
        "day",
        *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(running).cast("bigint").alias(n) for n in windows],
    )


def active_users_approx(sessions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Daily, weekly and monthly active members from HyperLogLog sketches.

    One sketch per day is built with partial aggregation; weekly and monthly
    values union the sketches of the trailing 7 and 30 days, so no member ids
    cross the shuffle. Exact zero on days without sessions.
    """
    day_sketch = (
        sessions.where(F.col("member_id").isNotNull() & F.col("session_start").isNotNull())
        .groupBy(F.to_date("session_start").alias("day"))
        .agg(F.hll_sketch_agg("member_id", lg_config_k).alias("sketch"))
    )
    bounds = day_sketch.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    cal = days.join(day_sketch, "day", "left").withColumn("d", F.unix_date("day"))

    def trailing(span):
        # one row per calendar day, bounded by the calendar
        return Window.orderBy("d").rangeBetween(-(span - 1), 0)

    def estimate(c):
        return F.coalesce(F.round(F.hll_sketch_estimate(c)).cast("bigint"), F.lit(0).cast("bigint"))

    return cal.select(
        "day",
        estimate(F.col("sketch")).alias("dau"),
        estimate(F.hll_union_agg("sketch").over(trailing(7))).alias("wau"),
        estimate(F.hll_union_agg("sketch").over(trailing(30))).alias("mau"),
    )


def dau_mau_stickiness(sessions: DataFrame) -> DataFrame:
    """Average daily active members over a month's distinct active members."""
    per_member = member_day_sets(sessions)
    daily = active_users(sessions, {"dau": 1})
    by_month = daily.groupBy(month_start("day").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("n_days"), F.avg("dau").alias("avg_dau")
    )
    mau = (
        per_member.select(
            F.explode(F.array_distinct(F.transform("days", lambda d: F.trunc(d, "month")))).alias("month")
        )
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("mau"))
    )
    return by_month.join(mau, "month", "left").select(
        "month",
        "n_days",
        "avg_dau",
        F.coalesce("mau", F.lit(0)).cast("bigint").alias("mau"),
        ratio("avg_dau", F.coalesce("mau", F.lit(0))).alias("stickiness"),
    )


SESSION_COLUMNS = ["member_id", "session_start", "session_end", "device_type"]


def split_sessions(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine). Clean: distinct sessions whose end is present and
    not before the start, with ``duration_seconds``. Quarantine: the other
    rows with ``reason`` 'open' (no end) or 'ends_before_start'."""
    s = sessions.select(*SESSION_COLUMNS)
    valid = F.col("session_end").isNotNull() & (F.col("session_end") >= F.col("session_start"))
    clean = (
        s.where(valid)
        .distinct()
        .withColumn(
            "duration_seconds",
            (F.unix_micros("session_end") - F.unix_micros("session_start")).cast("double") / 1e6,
        )
    )
    quarantine = s.where(~valid | F.col("session_start").isNull()).withColumn(
        "reason", F.when(F.col("session_end").isNull(), "open").otherwise("ends_before_start")
    )
    return clean, quarantine


def session_duration_by_device(clean_sessions: DataFrame) -> DataFrame:
    """Session counts and exact length statistics per device type as written."""
    return clean_sessions.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("duration_seconds").alias("total_seconds"),
        (F.sum("duration_seconds") / F.count(F.lit(1))).alias("avg_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
    )


def session_duration_quantiles(clean_sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 session length per device type.

    Greenwald-Khanna summaries merged per group; each value is an observed
    duration whose rank is within n/``accuracy`` of the target rank.
    """
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return clean_sessions.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("n_sessions"), q.alias("q")
    ).select(
        "device_type",
        "n_sessions",
        F.col("q")[0].alias("p50_seconds"),
        F.col("q")[1].alias("p90_seconds"),
        F.col("q")[2].alias("p99_seconds"),
    )


def weekly_active_members(activity: DataFrame) -> DataFrame:
    """Distinct members with daily metrics in each week (unknown members too)."""
    return (
        activity.where(F.col("member_id").isNotNull() & F.col("metric_date").isNotNull())
        .select(week_start("metric_date").alias("week_start"), "member_id")
        .distinct()
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )


def feature_penetration(adoption: DataFrame, weekly_active: DataFrame) -> DataFrame:
    """Share of each week's active members who used each feature that week."""
    return (
        adoption.where(F.col("week_start").isNotNull())
        .join(weekly_active, "week_start", "left")
        .select(
            "week_start",
            "feature",
            "unique_users",
            F.coalesce("active_members", F.lit(0)).cast("bigint").alias("active_members"),
            ratio("unique_users", F.coalesce("active_members", F.lit(0))).alias("penetration"),
        )
    )


def member_activity_summary(
    members: DataFrame, activity: DataFrame, events: DataFrame, sessions: DataFrame
) -> DataFrame:
    """One profile row per known member. Every side is aggregated by
    member_id first, so the joins are co-partitioned and only one row per
    member moves through them. Distinct days and features are counted as
    sizes of per-member sets (bounded by the calendar and the feature list),
    which dedupe map-side and need one shuffle instead of two."""
    ids = members.where(F.col("member_id").isNotNull()).select("member_id").distinct()
    days = (
        activity.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.size(F.collect_set("metric_date")).cast("bigint").alias("active_days"),
            F.min("metric_date").alias("first_active_date"),
            F.max("metric_date").alias("last_active_date"),
        )
    )
    ev = (
        events.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.size(F.collect_set("feature")).cast("bigint").alias("n_features"),
        )
    )
    ses = (
        sessions.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("n_sessions"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        ids.join(days, "member_id", "left")
        .join(ev, "member_id", "left")
        .join(ses, "member_id", "left")
        .select(
            "member_id",
            F.coalesce("active_days", zero).alias("active_days"),
            "first_active_date",
            "last_active_date",
            F.coalesce("n_events", zero).alias("n_events"),
            F.coalesce("n_features", zero).alias("n_features"),
            F.coalesce("n_sessions", zero).alias("n_sessions"),
        )
    )


def session_frequency(sessions: DataFrame) -> DataFrame:
    """Sessions per active member, for each week and device type as written.

    Every distinct row is a session, open and backwards ones included.
    """
    per_member = (
        sessions.select(*SESSION_COLUMNS)
        .distinct()
        .groupBy(week_start(F.to_date("session_start")).alias("week_start"), "device_type", "member_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_member.groupBy("week_start", "device_type")
        .agg(F.sum("n").alias("n_sessions"), F.count("member_id").alias("active_members"))
        .withColumn("sessions_per_member", ratio("n_sessions", "active_members"))
    )


def growth_accounting(activity: DataFrame) -> DataFrame:
    """Each week's active members, split into new, retained and returned, and those lost since the week before.

    All weeks from the first to the last with activity have a row. The window
    over a member's weeks sees at most one row per calendar week.
    """
    weeks = (
        activity.where(F.col("member_id").isNotNull() & F.col("metric_date").isNotNull())
        .select("member_id", week_start("metric_date").alias("week"))
        .distinct()
    )
    own = Window.partitionBy("member_id").orderBy("week")
    gap = F.datediff("week", F.lag("week").over(own))
    leaves = F.coalesce(F.datediff(F.lead("week").over(own), "week") > 7, F.lit(True))
    counts = ["active_members", "new_members", "retained_members", "returned_members", "lost_members"]
    here = F.struct(
        F.col("week").alias("week_start"),
        *[c.cast("int").alias(n) for c, n in zip((F.lit(1), gap.isNull(), F.coalesce(gap == 7, F.lit(False)), F.coalesce(gap > 7, F.lit(False)), F.lit(0)), counts)],
    )
    after = F.struct(
        F.date_add("week", 7).alias("week_start"), *[(F.lit(1) if n == "lost_members" else F.lit(0)).alias(n) for n in counts]
    )
    changes = (
        weeks.select(here.alias("here"), F.when(leaves, after).alias("after"))
        .select(F.inline(F.array_compact(F.array("here", "after"))))
        .groupBy("week_start")
        .agg(*[F.sum(n).alias(n) for n in counts])
    )
    # From here on there is one row per calendar week. Weeks after the last activity only hold losses.
    everything, calendar = Window.partitionBy(F.lit(0)), Window.orderBy("week_start")
    last = F.max(F.when(F.col("active_members") > 0, F.col("week_start"))).over(everything)
    until = F.coalesce(F.date_sub(F.lead("week_start").over(calendar), 7), "week_start")
    return (
        changes.withColumn("last", last)
        .where("week_start <= last")
        .withColumn("until", until)
        .withColumn("each", F.explode(F.sequence("week_start", "until", F.expr("interval 7 days"))))
        .select(F.col("each").alias("week_start"), *[F.when(F.col("each") == F.col("week_start"), F.col(n)).otherwise(0).alias(n) for n in counts])
    )

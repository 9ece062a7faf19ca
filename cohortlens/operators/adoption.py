"""Weekly feature adoption: unique, new and repeat users per week and feature.

Plan shape. One scan of the events is folded map-side to distinct (member_id,
feature, week_start) rows, so a hot account or a hot feature has at most one
row per week before any shuffle. A window over these few rows finds each
pair's first week, and one more aggregation counts users per week and feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import ratio, week_start

ADOPTION_COLUMNS = ["week_start", "feature", "unique_users", "new_adopters", "repeat_users"]


def _keyed(events: DataFrame) -> DataFrame:
    return events.where(F.col("member_id").isNotNull() & F.col("feature").isNotNull())


def first_use(events: DataFrame) -> DataFrame:
    """Earliest date each member used each feature, over all history.

    Columns: member_id, feature, first_event_date (NULL if every row of the
    pair is undated).
    """
    return (
        _keyed(events)
        .groupBy("member_id", "feature")
        .agg(F.min("event_date").alias("first_event_date"))
    )


def member_feature_weeks(events: DataFrame) -> DataFrame:
    """Distinct (member_id, feature, week_start) with a use that week;
    undated rows give a NULL week_start."""
    return (
        _keyed(events)
        .select("member_id", "feature", week_start("event_date").alias("week_start"))
        .distinct()
    )


def member_feature_week_sets(events: DataFrame) -> DataFrame:
    """One row per (member_id, feature, week_start) used, with the member's
    first week for the feature (``first_week``), from per-pair week sets."""
    per_pair = _keyed(events).groupBy("member_id", "feature").agg(
        F.min("event_date").alias("first_event_date"),
        F.collect_set(week_start("event_date")).alias("weeks"),
        F.bool_or(F.col("event_date").isNull()).alias("has_undated"),
    )
    weeks = F.when(
        F.col("has_undated"), F.concat(F.col("weeks"), F.array(F.lit(None).cast("date")))
    ).otherwise(F.col("weeks"))
    return per_pair.select(
        "member_id",
        "feature",
        week_start("first_event_date").alias("first_week"),
        F.explode(weeks).alias("week_start"),
    )


def _count_users(weeks: DataFrame, keys: list[str]) -> DataFrame:
    """Unique, new and repeat users per key, from distinct member weeks with first_week."""
    return weeks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("unique_users"),
        F.count_if(F.col("week_start") == F.col("first_week")).alias("new_adopters"),
        F.count_if(F.col("week_start") > F.col("first_week")).alias("repeat_users"),
    )


def _weeks_since_first_use(events: DataFrame) -> DataFrame:
    """``member_feature_weeks`` with the member's first week for the feature."""
    pair = Window.partitionBy("member_id", "feature")
    return member_feature_weeks(events).withColumn("first_week", F.min("week_start").over(pair))


def weekly_adoption(events: DataFrame) -> DataFrame:
    """Distinct users per week and feature, split into new and repeat users.

    A member is new in the week of its first use of the feature (over all
    history) and repeat in every later week, so new + repeat = unique in each
    dated week. Undated events form a NULL week with no new or repeat users.
    """
    return _count_users(_weeks_since_first_use(events), ["week_start", "feature"]).select(*ADOPTION_COLUMNS)


def weekly_adoption_approx(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``weekly_adoption`` with HyperLogLog sketch counts.

    Membership in new or repeat stays exact (first use is exact); only the
    final distinct counts are sketched. DataSketches HLL keeps an exact list
    of hashed ids while a cell is small and switches to a 2^lg_config_k
    register sketch (relative error about 0.8% at 14) only for large cells,
    and sketches merge map-side, so no member ids cross the last shuffle.
    """
    mfw = member_feature_week_sets(events)
    m = F.col("member_id")

    def sketch_count(c):
        return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))).cast("bigint")

    return mfw.groupBy("week_start", "feature").agg(
        sketch_count(m).alias("unique_users"),
        sketch_count(F.when(F.col("week_start") == F.col("first_week"), m)).alias("new_adopters"),
        sketch_count(F.when(F.col("week_start") > F.col("first_week"), m)).alias("repeat_users"),
    ).select(*ADOPTION_COLUMNS)


def top_features(adoption: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` features with the largest summed weekly unique users.

    Sums member-weeks, not distinct members. Ties go to the feature first in
    code-point order. Planned as a distributed top-k (TakeOrderedAndProject).
    """
    totals = adoption.groupBy("feature").agg(F.sum("unique_users").cast("bigint").alias("total_users"))
    top = totals.orderBy(F.desc("total_users"), F.asc("feature")).limit(k)
    # at most k rows reach this window
    rank = F.row_number().over(Window.orderBy(F.desc("total_users"), F.asc("feature")))
    return top.select("feature", "total_users", rank.cast("int").alias("rank"))


def top_feature_trends(adoption: DataFrame, k: int = 5) -> DataFrame:
    """Weekly unique-user series of the top ``k`` features (NULL week kept)."""
    top = top_features(adoption, k).select("feature")
    # the top list holds at most k rows, so broadcasting it is always safe
    return adoption.join(F.broadcast(top), "feature", "left_semi").select(
        "feature", "week_start", "unique_users"
    )


def new_vs_repeat(adoption: DataFrame) -> DataFrame:
    """Weekly totals of new adopters and repeat users over all features.

    Sums member-feature pairs; the NULL week is dropped.
    """
    return (
        adoption.where(F.col("week_start").isNotNull())
        .groupBy("week_start")
        .agg(
            F.sum("new_adopters").cast("bigint").alias("new_adopters"),
            F.sum("repeat_users").cast("bigint").alias("repeat_users"),
        )
    )


def feature_stickiness(adoption: DataFrame) -> DataFrame:
    """Repeat users per new adopter for each week and feature."""
    return adoption.select(
        "week_start",
        "feature",
        "new_adopters",
        "repeat_users",
        ratio("repeat_users", "new_adopters").alias("stickiness"),
    )


def member_segments(members: DataFrame, segment: str) -> DataFrame:
    """Distinct (member_id, segment value) pairs, NULL values included.

    Grouped by member_id, so a later join on member_id needs no new shuffle.
    """
    per_member = (
        members.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.collect_set(segment).alias("values"),
            F.bool_or(F.col(segment).isNull()).alias("has_null"),
        )
    )
    values = F.when(
        F.col("has_null"), F.concat(F.col("values"), F.array(F.lit(None).cast("string")))
    ).otherwise(F.col("values"))
    return per_member.select("member_id", F.explode(values).alias(segment))


def adoption_by_segment(events: DataFrame, members: DataFrame, segment: str) -> DataFrame:
    """``weekly_adoption`` split by a member attribute such as plan_type.

    First use stays per member and feature over all history. A member counts
    under every distinct value its member rows carry; members unknown to
    ``members`` count under NULL.
    """
    weeks = _weeks_since_first_use(events).join(member_segments(members, segment), "member_id", "left")
    return _count_users(weeks, ["week_start", "feature", segment])


def feature_cumulative_adopters(adoption: DataFrame) -> DataFrame:
    """Cumulative distinct adopters of each feature by week (running sum of
    new adopters; each member is new exactly once per feature)."""
    running = Window.partitionBy("feature").orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return adoption.where(F.col("week_start").isNotNull()).select(
        "feature",
        "week_start",
        "new_adopters",
        F.sum("new_adopters").over(running).cast("bigint").alias("cumulative_adopters"),
    )


def adoption_week_over_week(adoption: DataFrame) -> DataFrame:
    """Change in unique users against the week exactly 7 days earlier."""
    by_feature = Window.partitionBy("feature").orderBy("week_start")
    dated = adoption.where(F.col("week_start").isNotNull())
    prev_week = F.lag("week_start").over(by_feature)
    prev_users = F.lag("unique_users").over(by_feature)
    with_prev = dated.select(
        "feature",
        "week_start",
        "unique_users",
        F.when(prev_week == F.date_sub("week_start", 7), prev_users)
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("prev_unique_users"),
    )
    return with_prev.select(
        "feature",
        "week_start",
        "unique_users",
        "prev_unique_users",
        (F.col("unique_users") - F.col("prev_unique_users")).alias("user_change"),
        ratio(F.col("unique_users") - F.col("prev_unique_users"), "prev_unique_users").alias("growth"),
    )


def feature_co_usage(events: DataFrame) -> DataFrame:
    """Members who used both features of a pair in the same week.

    Members with the same set of features in a week are folded together
    first, so pairs are generated once per distinct feature set and week and
    weighted by its member count, not once per member.
    """
    dated = _keyed(events).where(F.col("event_date").isNotNull())
    sets = (
        dated.groupBy("member_id", week_start("event_date").alias("week_start"))
        .agg(F.array_sort(F.collect_set("feature")).alias("features"))
        .where(F.size("features") >= 2)
        .groupBy("week_start", "features")
        .agg(F.count(F.lit(1)).alias("n_members"))
    )
    n = F.size("features")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.slice("features", i + 1, n),
                lambda b: F.struct(F.element_at("features", i).alias("feature_a"), b.alias("feature_b")),
            ),
        )
    )
    return (
        sets.select("week_start", "n_members", F.inline(pairs))
        .groupBy("week_start", "feature_a", "feature_b")
        .agg(F.sum("n_members").cast("bigint").alias("shared_users"))
    )


def time_to_first_use(events: DataFrame, members: DataFrame) -> DataFrame:
    """Days from a member's (earliest) signup to its first use of each feature."""
    signup = (
        members.where(F.col("member_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("member_id")
        .agg(F.min("signup_date").alias("signup_date"))
    )
    fu = first_use(events).where(F.col("first_event_date").isNotNull())
    return fu.join(signup, "member_id").select(
        "member_id",
        "feature",
        "signup_date",
        "first_event_date",
        F.datediff("first_event_date", "signup_date").alias("days_to_first_use"),
    )


def signup_cohorts(members: DataFrame) -> DataFrame:
    """Distinct (member_id, cohort_week) of members rows with an id and a
    signup date; a member whose rows fall in two weeks is in both."""
    return (
        members.where(F.col("member_id").isNotNull() & F.col("signup_date").isNotNull())
        .select("member_id", week_start("signup_date").alias("cohort_week"))
        .distinct()
    )


def cohort_feature_adoption(events: DataFrame, members: DataFrame) -> DataFrame:
    """Share of each signup-week cohort that has ever used each feature."""
    cohorts = signup_cohorts(members)
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    pairs = _keyed(events).select("member_id", "feature").distinct()
    adopters = (
        cohorts.join(pairs, "member_id")
        .groupBy("cohort_week", "feature")
        .agg(F.count(F.lit(1)).alias("adopters"))
    )
    return adopters.join(sizes, "cohort_week").select(
        "cohort_week",
        "feature",
        "cohort_size",
        "adopters",
        ratio("adopters", "cohort_size").alias("adoption_rate"),
    )


# Weeks after adoption at which repeat use is measured.
REPEAT_HORIZONS = (1, 4, 12)


def feature_repeat_rate(events: DataFrame, horizons=REPEAT_HORIZONS) -> DataFrame:
    """Share of each feature's new adopters of a week who use the feature
    again exactly ``k`` weeks later, for each k in ``horizons``.

    Reuses the per-(member, feature) week sets of the adoption plan: one
    shuffle on (member_id, feature) and a small final aggregation.
    """
    per_pair = _keyed(events).where(F.col("event_date").isNotNull()).groupBy("member_id", "feature").agg(
        F.min(week_start("event_date")).alias("adoption_week"),
        F.collect_set(week_start("event_date")).alias("weeks"),
    )
    flags = [
        F.array_contains("weeks", F.date_add("adoption_week", 7 * k)).alias(f"w{k}") for k in horizons
    ]
    counts = per_pair.select("feature", "adoption_week", *flags).groupBy("feature", "adoption_week").agg(
        F.count(F.lit(1)).alias("new_adopters"),
        *[F.count_if(F.col(f"w{k}")).alias(f"returned_w{k}") for k in horizons],
    )
    return counts.select(
        "feature",
        "adoption_week",
        "new_adopters",
        *[f"returned_w{k}" for k in horizons],
        *[ratio(f"returned_w{k}", "new_adopters").alias(f"repeat_rate_w{k}") for k in horizons],
    )

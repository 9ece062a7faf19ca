"""Active members and cohort retention maintained from activity streams.

Distinct counts are kept exact with streaming deduplication (state of seen
member-day, member-week or member-window keys, without expiry, since rows
may arrive in any order) followed by a streaming count. The result tables
are small (days, weeks or cohort groups) and are written whole each batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import ratio, week_start
from cohortlens.functions.joins import join_null_safe
from cohortlens.operators.retention import COHORT_KEYS, RETENTION_WINDOWS
from cohortlens.streaming.sources import start


def _overwrite(path: str, columns: list[str]):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.select(*columns).write.mode("overwrite").parquet(path)

    return write


def stream_daily_active_members(sessions: DataFrame, result_path: str, checkpoint: str, trigger=None):
    """Distinct members with a session start on each UTC day."""
    counts = (
        sessions.where(F.col("member_id").isNotNull() & F.col("session_start").isNotNull())
        .select(F.to_date("session_start").alias("day"), "member_id")
        .dropDuplicates(["day", "member_id"])
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        _overwrite(result_path, ["day", "active_members"])
    )
    return start(writer, checkpoint, trigger)


def stream_weekly_active_members(activity: DataFrame, result_path: str, checkpoint: str, trigger=None):
    """Distinct members with daily metrics in each week."""
    counts = (
        activity.where(F.col("member_id").isNotNull() & F.col("metric_date").isNotNull())
        .select(week_start("metric_date").alias("week_start"), "member_id")
        .dropDuplicates(["week_start", "member_id"])
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        _overwrite(result_path, ["week_start", "active_members"])
    )
    return start(writer, checkpoint, trigger)


def stream_retention_cohorts(
    activity: DataFrame,
    members: DataFrame,
    result_path: str,
    checkpoint: str,
    trigger=None,
    windows=RETENTION_WINDOWS,
):
    """Cohort retention with activity read as a stream against members.

    Activity rows are joined to member rows (a stream-static join on
    member_id) and kept only inside a window; each (group, member, horizon)
    counts once. Cohort sizes come from the members table each batch.
    """
    keys = [*COHORT_KEYS, "cohort_week"]
    rows = members.where(F.col("member_id").isNotNull()).select(
        "member_id", *COHORT_KEYS, "signup_date", week_start("signup_date").alias("cohort_week")
    ).distinct()
    offset = F.datediff("metric_date", "signup_date")
    horizon = reduce(
        lambda acc, item: acc.when(offset.between(item[1][0], item[1][1]), F.lit(item[0])),
        list(windows.items())[1:],
        F.when(offset.between(*list(windows.values())[0]), F.lit(list(windows)[0])),
    )
    hits = (
        activity.where(F.col("member_id").isNotNull() & F.col("metric_date").isNotNull())
        .join(rows, "member_id")
        .select(*keys, "member_id", horizon.alias("horizon"))
        .where(F.col("horizon").isNotNull())
        .dropDuplicates([*keys, "member_id", "horizon"])
        .groupBy(*keys, "horizon")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sizes = (
        members.select("member_id", *COHORT_KEYS, week_start("signup_date").alias("cohort_week"))
        .distinct()
        .groupBy(*keys)
        .agg(F.count("member_id").alias("cohort_size"))
    )

    def write(batch: DataFrame, epoch_id: int) -> None:
        active = batch.groupBy(*keys).agg(
            *[F.sum(F.when(F.col("horizon") == n, F.col("n"))).alias(f"_a{n}") for n in windows]
        )
        table = join_null_safe(sizes, active, keys, "left").select(
            *keys,
            "cohort_size",
            *[F.coalesce(f"_a{n}", F.lit(0)).cast("bigint").alias(f"active_d{n}") for n in windows],
        )
        table.select(
            *keys,
            "cohort_size",
            *[f"active_d{n}" for n in windows],
            *[ratio(f"active_d{n}", "cohort_size").alias(f"retention_d{n}") for n in windows],
        ).write.mode("overwrite").parquet(result_path)

    return start(hits.writeStream.outputMode("complete").foreachBatch(write), checkpoint, trigger)

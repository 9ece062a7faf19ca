"""Data-quality checks on the marts and findings on the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.retention import active_dates

ADOPTION_REQUIRED = ("week_start", "feature", "unique_users")
ADOPTION_KEYS = ("week_start", "feature")
RETENTION_REQUIRED = ("plan_type", "acquisition_channel", "cohort_week", "cohort_size")
RETENTION_KEYS = ("plan_type", "acquisition_channel", "cohort_week")


def check_not_null(df: DataFrame, columns) -> DataFrame:
    """One row per column: NULL count and whether the check passed.
    A single aggregation pass over the table."""
    columns = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_failures")) for i, c in enumerate(columns)]
    )
    return counts.select(F.inline(cells)).select(
        "column_name", "n_failures", (F.col("n_failures") == 0).alias("passed")
    )


def check_unique(df: DataFrame, keys) -> DataFrame:
    """Key values held by more than one row, compared as columns. Rows with
    a NULL key part are ignored."""
    keys = list(keys)
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return (
        df.where(cond)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def duplicate_feature_events(events: DataFrame) -> DataFrame:
    """Events logged more than once: exact copies or later re-deliveries."""
    keys = ["member_id", "event_date", "feature", "event_name"]
    return (
        events.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("received_at").alias("n_arrivals"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("n_rows") > 1)
    )


def orphan_activity(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Activity of member ids that no members row carries. Activity is
    reduced per member before the anti-join, so both sides are keyed alike."""
    per_member = (
        activity.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("metric_date").alias("first_metric_date"),
            F.max("metric_date").alias("last_metric_date"),
        )
    )
    known = members.where(F.col("member_id").isNotNull()).select("member_id").distinct()
    return per_member.join(known, "member_id", "left_anti")


def conflicting_member_rows(members: DataFrame) -> DataFrame:
    """Members registered more than once, and whether the rows disagree."""
    return (
        members.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("plan_type", "acquisition_channel", "signup_date")).alias("n_versions"),
        )
        .where(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_versions") > 1)
    )


def activity_before_signup(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Members with activity dated before their (earliest) signup date."""
    signup = (
        members.where(F.col("member_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("member_id")
        .agg(F.min("signup_date").alias("signup_date"))
    )
    early = signup.join(active_dates(activity), "member_id").select(
        "member_id",
        "signup_date",
        F.filter("active_dates", lambda d: d < F.col("signup_date")).alias("early"),
    )
    return early.where(F.size("early") > 0).select(
        "member_id",
        "signup_date",
        F.size("early").cast("bigint").alias("n_days"),
        F.array_min("early").alias("first_metric_date"),
        F.array_max("early").alias("last_metric_date"),
    )


def event_lateness(events: DataFrame) -> DataFrame:
    """How many days after its event date each event arrived (UTC dates)."""
    lag = F.datediff(F.to_date("received_at"), F.col("event_date")).alias("lag_days")
    return events.groupBy(lag).agg(F.count(F.lit(1)).alias("n_rows"))

"""Incremental refresh of the stored marts, equal to a full rebuild.

Both marts are stored partitioned by week (adoption by ``week_start``,
retention by ``cohort_week``), so a refresh rewrites only the week
partitions whose rows changed (dynamic partition overwrite).

A refresh runs in three steps, each safe to repeat:

1. stage: compute the new contents of every changed partition from the
   stored mart and the raw tables, and write them to a staging folder keyed
   by the last committed run, with a marker once complete;
2. apply: overwrite the changed partitions from the staging folder;
3. commit: record what was merged in the ledger.

A refresh stopped at any point and rerun either recomputes the staging
(the mart is untouched before step 2) or re-applies the same staged rows,
so nothing is counted twice.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.files import read_text, write_text
from cohortlens.functions import week_start
from cohortlens.functions.joins import join_null_safe
from cohortlens.operators.adoption import ADOPTION_COLUMNS, weekly_adoption
from cohortlens.operators.retention import COHORT_KEYS, RETENTION_WINDOWS, retention_cohorts
from cohortlens.sinks.tables import replace_partitions

RETENTION_COLUMNS = [
    *COHORT_KEYS,
    "cohort_week",
    "cohort_size",
    *[f"active_d{n}" for n in RETENTION_WINDOWS],
    *[f"retention_d{n}" for n in RETENTION_WINDOWS],
]


def _read_meta(spark: SparkSession, path: str) -> dict | None:
    text = read_text(spark, f"{path}/meta.json")
    return None if text is None else json.loads(text)


def _write_meta(spark: SparkSession, path: str, meta: dict) -> None:
    write_text(spark, f"{path}/meta.json", json.dumps(meta))


def _ledger(spark: SparkSession, state_dir: str) -> dict:
    return _read_meta(spark, os.path.join(state_dir, "ledger")) or {"runs": []}


def _commit(spark: SparkSession, state_dir: str, entry: dict) -> None:
    ledger = _ledger(spark, state_dir)
    if not ledger["runs"] or ledger["runs"][-1] != entry:
        ledger["runs"].append(entry)
    _write_meta(spark, os.path.join(state_dir, "ledger"), ledger)


# ---- adoption ---------------------------------------------------------------

def adoption_changes(events: DataFrame, merged_upto, upto) -> DataFrame:
    """Per (week_start, feature), the change in unique, new and repeat users
    when events received in (merged_upto, upto] (epoch microseconds) join
    those already merged.

    Only member-feature pairs with new rows are re-examined: their weeks and
    first use before and after the arrivals give the change of their
    contribution to each week (a late earlier event moves "new" to its week
    and turns the old first week into "repeat").
    """
    # Comparing the column itself lets the scan skip what is outside the range.
    arrived, merged, last = F.col("received_at"), *(F.timestamp_micros(F.lit(t)) for t in (merged_upto, upto))
    usable = events.where(F.col("member_id").isNotNull() & F.col("feature").isNotNull() & (arrived <= last))
    touched = usable.where(arrived > merged).select("member_id", "feature").distinct()
    # One row per member, feature, week and side of the mark: no join sees a hot member's raw rows.
    keyed = usable.select("member_id", "feature", week_start("event_date").alias("event_date"), (arrived <= merged).alias("old")).distinct()
    old, week = F.col("old"), F.col("event_date")
    per_pair = keyed.join(touched, ["member_id", "feature"], "left_semi").groupBy("member_id", "feature").agg(
        F.collect_set(F.when(old, week)).alias("old_weeks"),
        F.bool_or(old & F.col("event_date").isNull()).alias("old_undated"),
        F.collect_set(week).alias("weeks"),
        F.bool_or(F.col("event_date").isNull()).alias("undated"),
    )
    all_weeks = F.when(
        F.col("undated"), F.concat("weeks", F.array(F.lit(None).cast("date")))
    ).otherwise(F.col("weeks"))
    rows = per_pair.select(
        "feature",
        "old_weeks",
        "old_undated",
        F.array_min("old_weeks").alias("old_first"),
        F.array_min("weeks").alias("new_first"),
        F.explode(all_weeks).alias("week_start"),
    )
    w = F.col("week_start")
    was_there = F.when(w.isNull(), F.col("old_undated")).otherwise(F.array_contains("old_weeks", w))

    def flag(c):
        return F.coalesce(c, F.lit(False)).cast("int")

    delta = rows.select(
        "week_start",
        "feature",
        (1 - flag(was_there)).alias("d_unique"),
        (flag(w == F.col("new_first")) - flag(was_there & (w == F.col("old_first")))).alias("d_new"),
        (flag(w > F.col("new_first")) - flag(was_there & (w > F.col("old_first")))).alias("d_repeat"),
    )
    return (
        delta.groupBy("week_start", "feature")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("d_unique", "d_new", "d_repeat")])
        .where((F.col("d_unique") != 0) | (F.col("d_new") != 0) | (F.col("d_repeat") != 0))
    )


def refresh_feature_adoption_mart(events: DataFrame, mart_path: str, state_dir: str) -> DataFrame:
    """Bring the adoption table at ``mart_path`` up to date with ``events``.

    The ledger in ``state_dir`` records the latest ``received_at`` merged
    (epoch microseconds); the first run builds the table in full. Nothing is
    stored before the first event arrives.
    """
    spark = events.sparkSession
    runs = _ledger(spark, state_dir)["runs"]
    merged_upto = runs[-1]["received_upto"] if runs else None
    stage = os.path.join(state_dir, "staging", f"after-{merged_upto or 'nothing'}")
    meta, replayed = _read_meta(spark, stage), True
    if meta is None:
        replayed = False
        upto = events.agg(F.unix_micros(F.max("received_at"))).first()[0]
        if upto is None and merged_upto is None:
            return weekly_adoption(events).select(*ADOPTION_COLUMNS)
        if upto is None or (merged_upto is not None and upto <= merged_upto):
            return _read_adoption(spark, mart_path)
        if merged_upto is None:
            rows = weekly_adoption(events.where(F.col("received_at") <= F.timestamp_micros(F.lit(upto))))
        else:
            changes = adoption_changes(events, merged_upto, upto)
            stored = _read_adoption(spark, mart_path)
            weeks = changes.select("week_start").distinct()
            base = join_null_safe(stored, weeks, ["week_start"], "left_semi")
            joined = join_null_safe(base, changes, ["week_start", "feature"], "full", keep_right_keys=True)
            rows = joined.select(
                F.coalesce("week_start", "_r_week_start").alias("week_start"),
                F.coalesce("feature", "_r_feature").alias("feature"),
                *[
                    (F.coalesce(c, F.lit(0)) + F.coalesce(d, F.lit(0))).cast("bigint").alias(c)
                    for c, d in (("unique_users", "d_unique"), ("new_adopters", "d_new"), ("repeat_users", "d_repeat"))
                ],
            )
        rows.select(*ADOPTION_COLUMNS).write.mode("overwrite").parquet(os.path.join(stage, "rows"))
        meta = {"received_upto": upto, "full": merged_upto is None}
        _write_meta(spark, stage, meta)
    staged = spark.read.parquet(os.path.join(stage, "rows"))
    if meta["full"]:
        staged.write.mode("overwrite").partitionBy("week_start").parquet(mart_path)
    else:
        replace_partitions(staged, mart_path, ["week_start"])
    _commit(spark, state_dir, {"received_upto": meta["received_upto"]})
    if replayed:  # a stopped run is complete now; merge what has arrived since it was staged
        return refresh_feature_adoption_mart(events, mart_path, state_dir)
    return _read_adoption(spark, mart_path)


def _read_adoption(spark, mart_path: str) -> DataFrame:
    return spark.read.parquet(mart_path).select(*ADOPTION_COLUMNS)


# ---- retention --------------------------------------------------------------

def _member_rows(members: DataFrame) -> DataFrame:
    return members.select("member_id", *COHORT_KEYS, "signup_date").distinct()


def _activity_pairs(activity: DataFrame) -> DataFrame:
    return (
        activity.where(F.col("member_id").isNotNull() & F.col("metric_date").isNotNull())
        .select("member_id", "metric_date")
        .distinct()
    )


def refresh_retention_mart(members: DataFrame, activity: DataFrame, mart_path: str, state_dir: str) -> DataFrame:
    """Bring the retention table at ``mart_path`` up to date.

    The state folder keeps the member rows and member-days already merged;
    rows not among them are the arrivals. Cohort groups holding an arriving
    member row, or a member with arriving activity, are recomputed from all
    of their member rows and those members' activity; other groups stay.
    """
    spark = members.sparkSession
    runs = _ledger(spark, state_dir)["runs"]
    run_no = len(runs)
    merged_members = os.path.join(state_dir, "merged_members")
    merged_activity = os.path.join(state_dir, "merged_activity")
    stage = os.path.join(state_dir, "staging", f"run-{run_no}")
    meta, replayed = _read_meta(spark, stage), True
    keys = [*COHORT_KEYS, "cohort_week"]
    if meta is None:
        replayed = False
        cur_members = _member_rows(members)
        cur_activity = _activity_pairs(activity)
        if run_no == 0:
            rows = retention_cohorts(members, activity)
            new_members, new_activity = cur_members, cur_activity
        else:
            new_members = join_null_safe(
                cur_members, spark.read.parquet(merged_members), ["member_id", *COHORT_KEYS, "signup_date"], "left_anti"
            )
            new_activity = cur_activity.join(
                spark.read.parquet(merged_activity), ["member_id", "metric_date"], "left_anti"
            )
            ids = (
                new_members.where(F.col("member_id").isNotNull()).select("member_id")
                .unionByName(new_activity.select("member_id"))
                .distinct()
            )
            grouped = cur_members.withColumn("cohort_week", week_start("signup_date"))
            groups = (
                grouped.join(ids, "member_id", "left_semi").select(*keys)
                .unionByName(new_members.select(*COHORT_KEYS, week_start("signup_date").alias("cohort_week")))
                .distinct()
            )
            in_groups = join_null_safe(grouped, groups, keys, "left_semi")
            group_members = in_groups.where(F.col("member_id").isNotNull()).select("member_id").distinct()
            recomputed = retention_cohorts(
                in_groups.drop("cohort_week"), cur_activity.join(group_members, "member_id", "left_semi")
            )
            stored = spark.read.parquet(mart_path).select(*RETENTION_COLUMNS)
            weeks = groups.select("cohort_week").distinct()
            kept = join_null_safe(join_null_safe(stored, weeks, ["cohort_week"], "left_semi"), groups, keys, "left_anti")
            rows = kept.unionByName(recomputed.select(*RETENTION_COLUMNS))
        rows.select(*RETENTION_COLUMNS).write.mode("overwrite").parquet(os.path.join(stage, "rows"))
        new_members.write.mode("overwrite").parquet(os.path.join(stage, "new_members"))
        new_activity.write.mode("overwrite").parquet(os.path.join(stage, "new_activity"))
        meta = {"run": run_no, "full": run_no == 0}
        _write_meta(spark, stage, meta)
    staged = spark.read.parquet(os.path.join(stage, "rows"))
    if meta["full"]:
        staged.write.mode("overwrite").partitionBy("cohort_week").parquet(mart_path)
    else:
        replace_partitions(staged, mart_path, ["cohort_week"])
    # re-appending after a stop only repeats rows of sets; harmless
    spark.read.parquet(os.path.join(stage, "new_members")).write.mode("append").parquet(merged_members)
    spark.read.parquet(os.path.join(stage, "new_activity")).write.mode("append").parquet(merged_activity)
    _commit(spark, state_dir, {"run": run_no})
    if replayed:  # a stopped run is complete now; merge what has arrived since it was staged
        return refresh_retention_mart(members, activity, mart_path, state_dir)
    return spark.read.parquet(mart_path).select(*RETENTION_COLUMNS)

"""Ready-to-run jobs: each reads the raw tables under ``source_dir`` (one
``<table>.parquet`` per table) and returns the job's DataFrame, lazily.

These are the functions a scheduler or notebook calls; the operators they
compose live in ``cohortlens.operators``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import activity_record as ar
from cohortlens.operators import adoption as ad
from cohortlens.operators import churn as ch
from cohortlens.operators import cleaning as cl
from cohortlens.operators import engagement as eg
from cohortlens.operators import early_use as eu
from cohortlens.operators import export as ex
from cohortlens.operators import forecast as fc
from cohortlens.operators import funnel as fn
from cohortlens.operators import members as mb
from cohortlens.operators import quality as qa
from cohortlens.operators import retention as rt
from cohortlens.operators import shifts as sh
from cohortlens.operators import subscriptions as sb
from cohortlens.plans import export_job, marts
from cohortlens.session import ensure_utc, new_run_dir, shared_dir
from cohortlens.sinks.tables import replace_table
from cohortlens.sources import read_source
from cohortlens.sources import load_raw_sources as _load_raw_sources
from cohortlens.sources import export_file as csvfile
from cohortlens.sources.tables import source_path


def _events(spark, source_dir):
    return read_source(spark, "feature_events", source_dir)


def _members(spark, source_dir):
    return read_source(spark, "members", source_dir)


def _activity(spark, source_dir):
    return read_source(spark, "daily_metrics", source_dir)


def _adoption(spark, source_dir):
    return ad.weekly_adoption(_events(spark, source_dir))


def _cohorts(spark, source_dir):
    return rt.retention_cohorts(_members(spark, source_dir), _activity(spark, source_dir))


# ---- adoption -------------------------------------------------------------

def first_use(spark: SparkSession, source_dir: str) -> DataFrame:
    return ad.first_use(_events(spark, source_dir))


def weekly_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    return _adoption(spark, source_dir)


def weekly_adoption_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return ad.weekly_adoption_approx(_events(spark, source_dir))


def top_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return ad.top_features(_adoption(spark, source_dir))


def top_feature_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return ad.top_feature_trends(_adoption(spark, source_dir))


def new_vs_repeat(spark: SparkSession, source_dir: str) -> DataFrame:
    return ad.new_vs_repeat(_adoption(spark, source_dir))


def feature_stickiness(spark: SparkSession, source_dir: str) -> DataFrame:
    return ad.feature_stickiness(_adoption(spark, source_dir))


def adoption_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return ad.adoption_by_segment(_events(spark, source_dir), _members(spark, source_dir), "plan_type")


def adoption_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return ad.adoption_by_segment(
        _events(spark, source_dir), _members(spark, source_dir), "acquisition_channel"
    )


def feature_cumulative_adopters(spark: SparkSession, source_dir: str) -> DataFrame:
    return ad.feature_cumulative_adopters(_adoption(spark, source_dir))


def adoption_week_over_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return ad.adoption_week_over_week(_adoption(spark, source_dir))


def feature_co_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return ad.feature_co_usage(_events(spark, source_dir))


def time_to_first_use(spark: SparkSession, source_dir: str) -> DataFrame:
    return ad.time_to_first_use(_events(spark, source_dir), _members(spark, source_dir))


def cohort_feature_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    return ad.cohort_feature_adoption(_events(spark, source_dir), _members(spark, source_dir))


# ---- retention ------------------------------------------------------------

def retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cohorts(spark, source_dir)


def retention_cohorts_rounded(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.retention_cohorts_rounded(_cohorts(spark, source_dir))


def retention_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.retention_overall(_cohorts(spark, source_dir))


def retention_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.retention_by_week(_cohorts(spark, source_dir))


def retention_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.retention_by_plan(_cohorts(spark, source_dir))


def retention_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.retention_by_channel(_cohorts(spark, source_dir))


def retention_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.retention_heatmap(rt.retention_by_week(_cohorts(spark, source_dir)))


def retention_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.retention_curves(rt.retention_by_plan(_cohorts(spark, source_dir)))


def cohort_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.cohort_churn(_cohorts(spark, source_dir))


def weekly_retention_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.weekly_retention_matrix(_members(spark, source_dir), _activity(spark, source_dir))


# ---- engagement -----------------------------------------------------------

def _sessions(spark, source_dir):
    return read_source(spark, "sessions", source_dir)


def _subscriptions(spark, source_dir):
    return read_source(spark, "subscriptions", source_dir)


def active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return eg.active_users(_sessions(spark, source_dir))


def active_users_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return eg.active_users_approx(_sessions(spark, source_dir))


def dau_mau_stickiness(spark: SparkSession, source_dir: str) -> DataFrame:
    return eg.dau_mau_stickiness(_sessions(spark, source_dir))


def session_duration_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    clean, _ = eg.split_sessions(_sessions(spark, source_dir))
    return eg.session_duration_by_device(clean)


def session_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    clean, _ = eg.split_sessions(_sessions(spark, source_dir))
    return eg.session_duration_quantiles(clean)


def weekly_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return eg.weekly_active_members(_activity(spark, source_dir))


def feature_penetration(spark: SparkSession, source_dir: str) -> DataFrame:
    return eg.feature_penetration(
        _adoption(spark, source_dir), eg.weekly_active_members(_activity(spark, source_dir))
    )


def member_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return eg.member_activity_summary(
        _members(spark, source_dir),
        _activity(spark, source_dir),
        _events(spark, source_dir),
        _sessions(spark, source_dir),
    )


def session_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return eg.session_frequency(_sessions(spark, source_dir))


def growth_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    return eg.growth_accounting(_activity(spark, source_dir))


def early_feature_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return rt.early_feature_retention(_members(spark, source_dir), _events(spark, source_dir), _activity(spark, source_dir))


def churn_scores(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Score members by their risk of churn; the model and its quality are stored in a folder of their own."""
    behaviour = ch.early_behaviour(
        _members(spark, source_dir), _activity(spark, source_dir), _events(spark, source_dir), _sessions(spark, source_dir)
    )
    return ch.churn_scores(behaviour, store_dir or new_run_dir(spark, "churn"))


# ---- subscriptions --------------------------------------------------------

def plan_at_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    return sb.plan_at_signup(_members(spark, source_dir), _subscriptions(spark, source_dir))


def retention_by_subscription(spark: SparkSession, source_dir: str) -> DataFrame:
    return sb.retention_by_subscription(
        _members(spark, source_dir), _activity(spark, source_dir), _subscriptions(spark, source_dir)
    )


def current_subscription(spark: SparkSession, source_dir: str) -> DataFrame:
    return sb.current_subscription(_subscriptions(spark, source_dir))


def subscription_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return sb.subscription_periods(_subscriptions(spark, source_dir))


def plan_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return sb.plan_changes(_subscriptions(spark, source_dir))


def lapsed_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return sb.lapsed_subscriptions(_subscriptions(spark, source_dir))


def subscription_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return sb.subscription_survival(_subscriptions(spark, source_dir))


def plan_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return sb.plan_conversion(_members(spark, source_dir), _subscriptions(spark, source_dir))


# ---- data quality ---------------------------------------------------------

def check_not_null_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_not_null(_adoption(spark, source_dir), qa.ADOPTION_REQUIRED)


def check_unique_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_unique(_adoption(spark, source_dir), qa.ADOPTION_KEYS)


def check_not_null_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_not_null(_cohorts(spark, source_dir), qa.RETENTION_REQUIRED)


def check_unique_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.check_unique(_cohorts(spark, source_dir), qa.RETENTION_KEYS)


def duplicate_feature_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.duplicate_feature_events(_events(spark, source_dir))


def orphan_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.orphan_activity(_members(spark, source_dir), _activity(spark, source_dir))


def conflicting_member_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.conflicting_member_rows(_members(spark, source_dir))


def activity_before_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.activity_before_signup(_members(spark, source_dir), _activity(spark, source_dir))


def event_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return qa.event_lateness(_events(spark, source_dir))


def load_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    names = ["feature_events", "members", "daily_metrics", "sessions", "subscriptions"]
    return _load_raw_sources({n: spark.read.parquet(source_path(source_dir, n)) for n in names})


# ---- export ---------------------------------------------------------------

def _export_lines(spark, source_dir):
    ensure_utc(spark)
    return spark.read.parquet(source_path(source_dir, "export_lines")).select(
        F.col("line_no").cast("bigint"), F.col("line").cast("string")
    )


def _classified(spark, source_dir):
    return ex.classify_export_rows(csvfile.read_events_csv(_export_lines(spark, source_dir)))


def event_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.event_payloads(_events(spark, source_dir))


def event_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.event_dedup(ex.event_payloads(_events(spark, source_dir)))


def event_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.event_batches(ex.event_payloads(_events(spark, source_dir)))


def insert_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.insert_id_collisions(_events(spark, source_dir))


def read_events_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return csvfile.events_csv_fields(_export_lines(spark, source_dir))


def invalid_export_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.invalid_export_rows(_classified(spark, source_dir))


def export_dry_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return ex.export_dry_run(_classified(spark, source_dir))


# ---- stored marts and tables ----------------------------------------------

def build_feature_adoption_mart(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    base = store_dir or os.path.join(shared_dir(spark), "marts")
    return marts.build_feature_adoption_mart(_events(spark, source_dir), os.path.join(base, marts.ADOPTION_TABLE))


def build_retention_mart(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    base = store_dir or os.path.join(shared_dir(spark), "marts")
    return marts.build_retention_mart(
        _members(spark, source_dir), _activity(spark, source_dir), os.path.join(base, marts.RETENTION_TABLE)
    )


def build_marts(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    return marts.build_marts(
        _events(spark, source_dir),
        _members(spark, source_dir),
        _activity(spark, source_dir),
        store_dir or os.path.join(shared_dir(spark), "marts"),
    )


def demo_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.demo_summary(_events(spark, source_dir), _members(spark, source_dir), _activity(spark, source_dir))


def clean_sessions(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store valid sessions (with durations) and quarantine the others."""
    base = store_dir or os.path.join(shared_dir(spark), "sessions")
    clean, quarantine = eg.split_sessions(_sessions(spark, source_dir))
    replace_table(quarantine, os.path.join(base, "sessions_quarantine"))
    return replace_table(clean, os.path.join(base, "sessions_clean"))


def clean_feature_events(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store the event log with unified features and one row per event, and quarantine unusable rows."""
    base = store_dir or os.path.join(shared_dir(spark), "events")
    clean, quarantine = cl.split_feature_events(_events(spark, source_dir))
    replace_table(quarantine, os.path.join(base, "feature_events_quarantine"))
    return replace_table(clean, os.path.join(base, "feature_events_clean"))


def clean_members(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store one row per member, all rows of members whose rows disagree for review, and unusable rows in quarantine."""
    base = store_dir or new_run_dir(spark, "members")
    members = _members(spark, source_dir)
    clean = replace_table(mb.merge_members(members), os.path.join(base, "members_clean"))
    replace_table(members.where("member_id is null"), os.path.join(base, "members_quarantine"))
    replace_table(members.join(clean.where("conflicting"), "member_id", "left_semi"), os.path.join(base, "members_review"))
    return clean


def export_events(
    spark: SparkSession, source_dir: str, transport, work_dir: str, shards: int | None = None
) -> DataFrame:
    """Deliver the export file through ``transport``; resumable from ``work_dir``."""
    return export_job.export_events(_export_lines(spark, source_dir), transport, work_dir, shards=shards)


def feature_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return ad.feature_repeat_rate(_events(spark, source_dir))


def feature_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return fn.feature_funnel(_events(spark, source_dir))


def retention_any_day(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Retention for every day up to 90. The record of who was active when is stored for other days and segments."""
    base = store_dir or new_run_dir(spark, "activity")
    record = replace_table(ar.activity_record(_activity(spark, source_dir)), os.path.join(base, "activity_record"), ["period"])
    return ar.retention_any_day(mb.merge_members(_members(spark, source_dir)), record)


def early_use_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much better early users of each feature are retained than like members."""
    return eu.early_use_effect(mb.merge_members(_members(spark, source_dir)), _events(spark, source_dir), _activity(spark, source_dir))


def plan_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected months on each plan, by the plan that a member is on now."""
    return fc.plan_forecast(_subscriptions(spark, source_dir))


def adoption_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weeks in which features gained or lost users for good, from the cleaned event log."""
    clean, _ = cl.split_feature_events(_events(spark, source_dir))
    return sh.adoption_shifts(clean)

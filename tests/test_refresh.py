"""Incremental mart refreshes equal full rebuilds, also after a stop."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.adoption import weekly_adoption
from cohortlens.operators.retention import retention_cohorts
from cohortlens.plans import refresh
from cohortlens.sources import read_source
from tests.conftest import data_dir, rows_of_spark

EVENTS_SCHEMA = "member_id bigint, event_date date, feature string, event_name string, received_at timestamp"


def _split_by_arrival(events, share):
    cut = events.select(F.percentile_approx(F.unix_micros("received_at"), share).alias("c")).first()["c"]
    return events.where(F.unix_micros("received_at") <= F.lit(cut))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_adoption_refresh_equals_rebuild(spark, scratch, scale):
    events = read_source(spark, "feature_events", data_dir(scale))
    base = os.path.join(scratch, f"refresh-adoption-{scale}")
    mart, state = os.path.join(base, "mart"), os.path.join(base, "state")
    refresh.refresh_feature_adoption_mart(_split_by_arrival(events, 0.5), mart, state)
    refresh.refresh_feature_adoption_mart(_split_by_arrival(events, 0.8), mart, state)
    got = refresh.refresh_feature_adoption_mart(events, mart, state)
    want = rows_of_spark(weekly_adoption(events))
    assert rows_of_spark(got) == want
    # no new rows: nothing changes
    assert rows_of_spark(refresh.refresh_feature_adoption_mart(events, mart, state)) == want


def test_adoption_refresh_late_earlier_event(spark, scratch):
    # made-up events: a late row moves member 1's first use of coaching earlier
    t = dt.datetime
    rows = [
        (1, dt.date(2024, 1, 10), "coaching", "open", t(2024, 1, 10, 9)),
        (2, dt.date(2024, 1, 10), "coaching", "open", t(2024, 1, 10, 10)),
        (1, dt.date(2024, 1, 17), "coaching", "open", t(2024, 1, 17, 9)),
        (1, dt.date(2024, 1, 2), "coaching", "open", t(2024, 2, 1, 9)),
        (3, None, "coaching", "open", t(2024, 2, 1, 10)),
        (None, dt.date(2024, 1, 2), "coaching", "open", t(2024, 2, 1, 11)),
    ]
    events = spark.createDataFrame(rows, EVENTS_SCHEMA)
    base = os.path.join(scratch, "refresh-late")
    mart, state = os.path.join(base, "mart"), os.path.join(base, "state")
    refresh.refresh_feature_adoption_mart(events.where("received_at < '2024-01-20'"), mart, state)
    got = refresh.refresh_feature_adoption_mart(events, mart, state)
    assert rows_of_spark(got) == rows_of_spark(weekly_adoption(events))


def test_adoption_refresh_resumes_after_stop(spark, scratch, monkeypatch):
    events = read_source(spark, "feature_events", data_dir("sf0.001"))
    base = os.path.join(scratch, "refresh-stop")
    mart, state = os.path.join(base, "mart"), os.path.join(base, "state")
    refresh.refresh_feature_adoption_mart(_split_by_arrival(events, 0.6), mart, state)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(refresh, "replace_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh_feature_adoption_mart(events, mart, state)
    got = refresh.refresh_feature_adoption_mart(events, mart, state)
    assert rows_of_spark(got) == rows_of_spark(weekly_adoption(events))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retention_refresh_equals_rebuild(spark, scratch, scale):
    folder = data_dir(scale)
    members = read_source(spark, "members", folder)
    activity = read_source(spark, "daily_metrics", folder)
    cutoff = F.lit(dt.date(2024, 9, 1))
    late = F.coalesce(F.pmod(F.xxhash64("member_id", "metric_date"), F.lit(10)) == 0, F.lit(False))
    old_members = members.where(F.col("signup_date").isNull() | (F.col("signup_date") < cutoff))
    old_activity = activity.where(F.col("metric_date").isNull() | ((F.col("metric_date") < cutoff) & ~late))
    base = os.path.join(scratch, f"refresh-retention-{scale}")
    mart, state = os.path.join(base, "mart"), os.path.join(base, "state")
    refresh.refresh_retention_mart(old_members, old_activity, mart, state)
    got = refresh.refresh_retention_mart(members, activity, mart, state)
    want = rows_of_spark(retention_cohorts(members, activity))
    assert rows_of_spark(got) == want
    assert rows_of_spark(refresh.refresh_retention_mart(members, activity, mart, state)) == want


def test_first_refresh_before_any_event(spark, sf001, tmp_path):
    events = read_source(spark, "feature_events", sf001)
    mart, state = str(tmp_path / "mart"), str(tmp_path / "state")
    assert refresh.refresh_feature_adoption_mart(events.limit(0), mart, state).count() == 0
    assert rows_of_spark(refresh.refresh_feature_adoption_mart(events, mart, state)) == rows_of_spark(weekly_adoption(events))

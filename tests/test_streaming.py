"""Continuous jobs: after reading the whole table, in batches and across a
stop and restart from the checkpoint, each result equals its batch job."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.plans import jobs
from cohortlens.sources import read_source
from cohortlens.streaming import activity, adoption
from cohortlens.streaming.sources import read_table_stream
from tests.conftest import data_dir, rows_of_spark

N_FILES = 4


def _stage(spark, src_dir, table, order_col, folder, parts):
    df = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    ranked = df.withColumn("_part", F.ntile(N_FILES).over(Window.orderBy(order_col)))
    for i in parts:
        ranked.where(F.col("_part") == i + 1).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _run_in_two_halves(spark, scratch, name, table, order_col, start_query):
    """Stage half the files, run, stop; stage the rest, restart."""
    src = data_dir("sf0.001")
    base = os.path.join(scratch, f"stream-{name}")
    folder = os.path.join(base, "source")
    _stage(spark, src, table, order_col, folder, range(0, N_FILES // 2))
    stream = read_table_stream(spark, folder, table, max_files_per_trigger=1)
    start_query(stream, base).awaitTermination()
    _stage(spark, src, table, order_col, folder, range(N_FILES // 2, N_FILES))
    stream = read_table_stream(spark, folder, table, max_files_per_trigger=1)
    start_query(stream, base).awaitTermination()
    return src, base


def test_stream_feature_adoption(spark, scratch):
    src, base = _run_in_two_halves(
        spark, scratch, "adoption", "feature_events", "received_at",
        lambda s, b: adoption.stream_feature_adoption(s, os.path.join(b, "out"), os.path.join(b, "cp")),
    )
    got = spark.read.parquet(os.path.join(base, "out"))
    assert rows_of_spark(got) == rows_of_spark(jobs.weekly_adoption(spark, src))


def test_stream_daily_and_weekly_active(spark, scratch):
    src, base = _run_in_two_halves(
        spark, scratch, "daily", "sessions", "session_start",
        lambda s, b: activity.stream_daily_active_members(s, os.path.join(b, "out"), os.path.join(b, "cp")),
    )
    got = spark.read.parquet(os.path.join(base, "out"))
    want = jobs.active_users(spark, src).where("dau > 0").selectExpr("day", "dau AS active_members")
    assert rows_of_spark(got) == rows_of_spark(want)
    src, base = _run_in_two_halves(
        spark, scratch, "weekly", "daily_metrics", "metric_date",
        lambda s, b: activity.stream_weekly_active_members(s, os.path.join(b, "out"), os.path.join(b, "cp")),
    )
    got = spark.read.parquet(os.path.join(base, "out"))
    assert rows_of_spark(got) == rows_of_spark(jobs.weekly_active_members(spark, src))


def test_stream_retention_cohorts(spark, scratch):
    src = data_dir("sf0.001")
    members = read_source(spark, "members", src)
    _, base = _run_in_two_halves(
        spark, scratch, "retention", "daily_metrics", "member_id",
        lambda s, b: activity.stream_retention_cohorts(
            s, members, os.path.join(b, "out"), os.path.join(b, "cp")
        ),
    )
    got = spark.read.parquet(os.path.join(base, "out"))
    assert rows_of_spark(got) == rows_of_spark(jobs.retention_cohorts(spark, src))


def test_adoption_keeps_its_state_out_of_python_and_memory(spark, scratch):
    """Late, repeated and undated uses, one batch each."""
    import datetime as dt

    base = os.path.join(scratch, "stream-adoption-late")
    folder, out, cp = (os.path.join(base, n) for n in ("source", "out", "cp"))
    schema = "member_id bigint, event_date date, feature string, event_name string, received_at timestamp"
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    weeks = [dt.date(2024, 3, 4), dt.date(2024, 3, 11), dt.date(2024, 3, 18)]
    for days in ([weeks[1], weeks[2]], [weeks[1], None], [weeks[0], weeks[0]], [None]):
        spark.createDataFrame([(1, day, "coach", "open", at) for day in days], schema).coalesce(1).write.mode("append").parquet(folder)
        query = adoption.stream_feature_adoption(read_table_stream(spark, folder, "feature_events"), out, cp)
        query.awaitTermination()
    assert {tuple(r) for r in spark.read.parquet(out).collect()} == {(weeks[0], "coach", 1, 1, 0), (weeks[1], "coach", 1, 0, 1), (weeks[2], "coach", 1, 0, 1), (None, "coach", 1, 0, 0)}
    state = query.lastProgress["stateOperators"]
    assert {x["operatorName"] for x in state} == {"dedupe", "stateStoreSave"}
    assert all(any(name.startswith("rocksdb") for name in x["customMetrics"]) for x in state)

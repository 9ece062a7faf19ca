"""Inactivity alerts raised on the stream, run by run, against plain SQL over the whole table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from cohortlens.streaming.inactivity import INACTIVITY_ALERTS_SQL, stream_inactivity_alerts
from cohortlens.streaming.sources import read_table_stream
from tests.conftest import assert_same_rows, data_dir, duck_for

START = date(2024, 1, 1)


def _day(n):
    return START + timedelta(days=n)


def _arrive(spark, rows, base):
    """Let rows arrive, and run the job until it has read them."""
    rows.write.mode("append").parquet(f"{base}/source")
    stream_inactivity_alerts(read_table_stream(spark, f"{base}/source", "daily_metrics"), f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/alerts")


def test_one_alert_for_each_silence(spark, tmp_path):
    # Made-up days: member 1 returns on the last day that counts, 2 a day too late and twice, 3 never.
    runs = [
        ([(1, 0), (2, 0), (3, 0), (3, 0), (None, 5), (4, None)], set()),
        ([(1, 30)], {(2, 0), (3, 0)}),
        ([(2, 31), (2, 32)], {(2, 0), (3, 0)}),
        ([(9, 61)], {(2, 0), (3, 0), (1, 30)}),
        ([(9, 400)], {(2, 0), (3, 0), (1, 30), (2, 32), (9, 61)}),
    ]
    for rows, want in runs:
        rows = [(m, None if n is None else _day(n)) for m, n in rows]
        got = _arrive(spark, spark.createDataFrame(rows, "member_id long, metric_date date"), str(tmp_path))
        assert sorted(tuple(r) for r in got.collect()) == sorted((m, _day(n), _day(n + 30)) for m, n in want)


def test_alerts_equal_reference_sql_after_restarts(spark, tmp_path):
    for scale in ("sf0.001", "odd"):
        table = spark.read.parquet(f"{data_dir(scale)}/daily_metrics.parquet")
        early = F.coalesce(F.col("metric_date") < date(2024, 1, 1), F.lit(True))
        _arrive(spark, table.where(early), str(tmp_path / scale))
        got = _arrive(spark, table.where(~early), str(tmp_path / scale))
        assert_same_rows(got, duck_for(data_dir(scale)), INACTIVITY_ALERTS_SQL)

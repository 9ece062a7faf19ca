"""Alerts for members who have gone silent, raised once on the stream of daily activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.streaming.sources import start

#: Days without activity after which an alert is due.
SILENT_DAYS = 30


def inactivity_alerts(activity: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """member_id, last_active_date and alert_date of each silence that has lasted silent_days.

    activity: a stream of member_id and metric_date in the order of metric_date;
    a batch must hold its last day in full. Rows without either are ignored, and
    repeated ones change nothing. A member's run of activity is a session that
    each active day keeps open for silent_days. When the dates that have arrived
    pass its end, its alert is due and its state goes, so the state holds one
    session per member seen lately, and a member gone for good gets one alert.
    """
    at = F.col("metric_date").cast("timestamp")
    known = activity.where(F.col("member_id").isNotNull() & F.col("metric_date").isNotNull()).select("member_id", at.alias("at"))
    runs = known.withWatermark("at", "0 seconds").groupBy("member_id", F.session_window("at", f"{silent_days} days").alias("run")).agg(F.max("at").alias("last"))
    last = F.to_date("last")
    return runs.select("member_id", last.alias("last_active_date"), F.date_add(last, silent_days).alias("alert_date"))


def stream_inactivity_alerts(activity: DataFrame, out_path: str, checkpoint: str, trigger=None):
    """Append each alert to the table at out_path once it is due; a restart from the checkpoint neither loses nor repeats one."""
    writer = inactivity_alerts(activity).writeStream.format("parquet").option("path", out_path).outputMode("append")
    return start(writer, checkpoint, trigger)


INACTIVITY_ALERTS_SQL = """
WITH days AS (SELECT DISTINCT member_id, metric_date AS d FROM daily_metrics WHERE member_id IS NOT NULL AND metric_date IS NOT NULL),
following AS (SELECT member_id, d, lead(d) OVER (PARTITION BY member_id ORDER BY d) AS next FROM days)
SELECT member_id, d AS last_active_date, d + 30 AS alert_date FROM following
WHERE (next IS NULL OR next - d > 30) AND d + 30 <= (SELECT max(d) FROM days)
"""

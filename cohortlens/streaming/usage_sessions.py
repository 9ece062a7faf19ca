"""Stretches of regular feature use per member, followed on the event stream.

A usage session is a run of days of use that are at most a week apart. Each
micro-batch is folded to a row per member and day, merged with the sessions that
were still open, and cut into those that can grow and those that can't: what
arrives from now on is at most LATE_DAYS old, so a session that ended long enough
before is final. Open sessions are small and few. They hold the days that may
still be repeated, the number of the others, and the features; a member that
never pauses has one of them.

A batch writes one partition, which also holds the open sessions, and a replay
after a stop replaces it. So the output and the state can't disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.files import is_complete, names, remove_own
from cohortlens.streaming.sources import start

#: Days without use that a session may hold between two days of use, plus one.
GAP_DAYS = 7
#: Events that arrive later are set aside, and so are those dated over EARLY_DAYS after their arrival.
LATE_DAYS, EARLY_DAYS = 7, 1


def merge_sessions(parts: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    """Join parts of sessions (member_id, first_day, last_day, past_days, recent, features) that are at most gap days apart."""
    order = Window.partitionBy("member_id").orderBy("first_day", "last_day")
    reach = F.max("last_day").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    return (
        parts.withColumn("begins", F.coalesce(F.datediff("first_day", reach) > gap, F.lit(True)).cast("int"))
        .withColumn("session", F.sum("begins").over(order)).groupBy("member_id", "session")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.sum("past_days").alias("past_days"), joined("recent"), joined("features"))
        .drop("session")
    )


def _epochs(spark: SparkSession, folder: str) -> list[int]:
    found = [int(x.removeprefix("epoch=")) for x in names(spark, folder) if x.startswith("epoch=")]
    return sorted(x for x in found if is_complete(spark, f"{folder}/epoch={x}"))


def stream_usage_sessions(events: DataFrame, work_dir: str, checkpoint: str, trigger=None):
    """Follow usage sessions from events that arrive in the order of received_at.

    Events without member or date are ignored. Those that come too late or are
    dated too far ahead go to the table ``late`` under work_dir. usage_sessions
    reads the result at any time.
    """
    written: list[int] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark, table = batch.sparkSession, f"{work_dir}/sessions"
        today = batch.select(F.to_date(F.max("received_at"))).first()[0]
        if today is None:
            return
        delay = F.datediff(F.to_date("received_at"), "event_date")
        known = batch.where(F.col("member_id").isNotNull() & F.col("event_date").isNotNull()).withColumn("in_time", delay.between(-EARLY_DAYS, LATE_DAYS))
        known.where("not in_time").drop("in_time").write.mode("overwrite").parquet(f"{work_dir}/late/epoch={epoch_id}")
        parts = known.where("in_time").groupBy("member_id", "event_date").agg(F.collect_set("feature").alias("features")).select(
            "member_id", F.col("event_date").alias("first_day"), F.col("event_date").alias("last_day"), F.lit(0).cast("long").alias("past_days"),
            F.array("event_date").alias("recent"), "features",
        )
        before = [x for x in _epochs(spark, table) if x < epoch_id]
        if before:
            parts = parts.unionByName(_stored(spark, f"{table}/epoch={before[-1]}", parts).where("open = 1").drop("open"))
        # The earliest day that an event may still bring.
        floor = F.date_sub(F.lit(today), LATE_DAYS)
        past = F.size(F.filter("recent", lambda x: x < floor))
        merge_sessions(parts).withColumns({
            "past_days": F.col("past_days") + past, "recent": F.filter("recent", lambda x: x >= floor),
            "open": (F.datediff(floor, "last_day") <= GAP_DAYS).cast("int"),
        }).write.mode("overwrite").partitionBy("open").parquet(f"{table}/epoch={epoch_id}")
        # A replay of this batch needs the open sessions of the one before; older ones have served.
        written.append(epoch_id)
        if len(written) > 2:
            remove_own(spark, f"{table}/epoch={written.pop(0)}/open=1")

    return start(events.writeStream.foreachBatch(write), checkpoint, trigger)


def _stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.withColumn("open", F.lit(0)).schema).parquet(path)


def usage_sessions(spark: SparkSession, work_dir: str) -> DataFrame:
    """Each member's sessions so far, open ones included: member_id, first_day, last_day, active_days and n_features."""
    table = f"{work_dir}/sessions"
    epochs = _epochs(spark, table)
    schema = "member_id long, first_day date, last_day date, past_days long, recent array<date>, features array<string>, open int, epoch int"
    stored = spark.read.schema(schema).parquet(table) if epochs else spark.createDataFrame([], schema)
    return stored.where((F.col("open") == 0) | (F.col("epoch") == (epochs or [0])[-1])).select(
        "member_id", "first_day", "last_day", (F.col("past_days") + F.size("recent")).alias("active_days"), F.size("features").cast("long").alias("n_features")
    )


USAGE_SESSIONS_SQL = """
WITH u AS (
    SELECT DISTINCT member_id, event_date AS d, feature FROM feature_events
    WHERE member_id IS NOT NULL AND event_date IS NOT NULL AND date_diff('day', event_date, CAST(received_at AS DATE)) BETWEEN -1 AND 7
),
days AS (SELECT member_id, d, lag(d) OVER (PARTITION BY member_id ORDER BY d) AS before FROM (SELECT DISTINCT member_id, d FROM u)),
numbered AS (SELECT member_id, d, count(*) FILTER (WHERE before IS NULL OR d - before > 7) OVER (PARTITION BY member_id ORDER BY d) AS session FROM days)
SELECT n.member_id, min(n.d) AS first_day, max(n.d) AS last_day, count(DISTINCT n.d) AS active_days, count(DISTINCT u.feature) AS n_features
FROM numbered n JOIN u ON u.member_id = n.member_id AND u.d = n.d GROUP BY n.member_id, n.session
"""

"""Weekly adoption maintained from a stream of feature events.

Spark's state store keeps, without expiry, the weeks in which each member used
each feature, and when each week became known. What a batch adds to them tells
how it changes the unique, new and repeat users of each week: a late event
earlier than the known first use moves "new" to its own week and turns the old
first week into "repeat". The totals of those changes are the adoption table;
it is written whole each batch (its size is bounded by weeks times features).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import week_start
from cohortlens.operators.adoption import ADOPTION_COLUMNS
from cohortlens.streaming.sources import start, state_on_disk

_COUNTS = ["unique_users", "new_adopters", "repeat_users"]


def weeks_of_use(events: DataFrame) -> DataFrame:
    """Streaming (member_id, feature, uses): each week of use once, with the time of the micro-batch that brought it first."""
    return (
        events.where(F.col("member_id").isNotNull() & F.col("feature").isNotNull())
        .select("member_id", "feature", week_start("event_date").alias("week_start"))
        .dropDuplicates(["member_id", "feature", "week_start"])
        .withColumn("since", F.current_timestamp())
        .groupBy("member_id", "feature")
        .agg(F.collect_list(F.struct("week_start", "since")).alias("uses"))
    )


def adoption_changes(touched: DataFrame) -> DataFrame:
    """What the latest micro-batch changes in the counts of each week, from the weeks_of_use that it added to."""
    week = lambda x: x["week_start"]
    latest = F.array_max(F.transform("uses", lambda x: x["since"]))
    rows = touched.withColumn("latest", latest).select(
        "feature",
        F.filter("uses", lambda x: x["since"] == F.col("latest")).alias("added"),
        F.array_min(F.transform(F.filter("uses", lambda x: x["since"] < F.col("latest")), week)).alias("first_before"),
        F.array_min(F.transform("uses", week)).alias("first"),
    )

    def change(day, *by):
        # a use without a date is neither new nor repeated
        return F.struct(day.alias("week_start"), *[F.coalesce(x.cast("long"), F.lit(0).cast("long")).alias(n) for x, n in zip(by, _COUNTS, strict=True)])

    gained = F.transform("added", lambda x: change(week(x), F.lit(1), week(x) == F.col("first"), week(x) > F.col("first")))
    moved = F.array(change(F.col("first_before"), F.lit(0), F.lit(-1), F.lit(1)))
    return rows.select("feature", F.inline(F.when(F.col("first") < F.col("first_before"), F.concat(gained, moved)).otherwise(gained)))


def stream_feature_adoption(events: DataFrame, result_path: str, checkpoint: str, trigger=None):
    """Keep the weekly adoption table at ``result_path`` up to date.

    The totals lie in the checkpoint folder in two copies, which batches
    replace in turn: a batch replayed after a restart finds those of the batch before it.
    """
    def totals(epoch_id: int) -> str:
        return os.path.join(checkpoint, "totals", str(epoch_id % 2))

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        changes = adoption_changes(batch)
        if epoch_id:
            changes = changes.unionByName(spark.read.parquet(totals(epoch_id - 1)))
        counts = [F.sum(c).cast("bigint").alias(c) for c in _COUNTS]
        changes.groupBy("week_start", "feature").agg(*counts).write.mode("overwrite").parquet(totals(epoch_id))
        spark.read.parquet(totals(epoch_id)).select(*ADOPTION_COLUMNS).write.mode("overwrite").parquet(result_path)

    with state_on_disk(events.sparkSession):
        return start(weeks_of_use(events).writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)

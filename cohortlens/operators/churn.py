"""Which members will be gone by day 90, judged by their first 30 days."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.spread import spread, tasks_for
from cohortlens.operators.retention import RETENTION_WINDOWS
from cohortlens.session import settled

#: Days since signup that a score may look at, in spans whose active days are counted apart.
SPANS = ((0, 6), (7, 13), (14, 20), (21, 29))
FIRST_DAYS = 30
MEASURES = [f"days_{a}_{b}" for a, b in SPANS] + ["last_day", "events", "features", "sessions"]


def early_behaviour(
    members: DataFrame, activity: DataFrame, events: DataFrame, sessions: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """member_id, signup_date, churned_d90, plan, channel and MEASURES of members past their first 30 days on as_of.

    as_of defaults to the latest date in activity. A member counts from its
    earliest signup, and has churned without activity on days 88 to 92. That
    is null until those days are over. Tables are folded to member-days before
    they meet the members, so that no member's rows crowd one task.
    """
    today = F.lit(as_of).cast("date") if as_of is not None else activity.select(F.max("metric_date")).scalar()
    signups = (
        members.where(F.col("member_id").isNotNull() & F.col("signup_date").isNotNull())
        .groupBy("member_id")
        .agg(
            F.min("signup_date").alias("signup_date"),
            *[F.coalesce(F.min(F.lower(F.trim(c))), F.lit("")).alias(n) for c, n in (("plan_type", "plan"), ("acquisition_channel", "channel"))],
        )
        .where(F.datediff(today, "signup_date") >= FIRST_DAYS)
    )
    first, last = RETENTION_WINDOWS[90]

    def by_day(table: DataFrame, day: Column, *more: str) -> DataFrame:
        """How many rows (n) a member has on each day."""
        tasks = tasks_for(table)
        rows = table.select("member_id", day.alias("day"), *more)
        return spread(spread(rows, tasks, *rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n")), tasks, "member_id")

    def since_signup(days: DataFrame, until: int) -> DataFrame:
        joined = days.join(signups.select("member_id", "signup_date"), "member_id").withColumn("age", F.datediff("day", "signup_date"))
        return joined.where(F.col("age").between(0, until)).groupBy("member_id")

    def log_sum(n: str) -> Column:
        return F.log1p(F.sum(n))

    early = F.when(F.col("age") < FIRST_DAYS, F.col("age"))
    active = since_signup(by_day(activity, F.col("metric_date")), last).agg(
        *[F.count_if(F.col("age").between(a, b)).alias(f"days_{a}_{b}") for a, b in SPANS],
        (F.max(early) + 1).alias("last_day"),
        F.bool_or(F.col("age").between(first, last)).alias("stays"),
    )
    used = since_signup(by_day(events, F.col("event_date"), "feature"), FIRST_DAYS - 1).agg(log_sum("n").alias("events"), F.size(F.collect_set("feature")).alias("features"))
    visits = since_signup(by_day(sessions, F.to_date("session_start")), FIRST_DAYS - 1).agg(log_sum("n").alias("sessions"))
    known = F.datediff(today, "signup_date") >= last
    return (
        signups.join(active, "member_id", "left").join(used, "member_id", "left").join(visits, "member_id", "left")
        .select(
            "member_id", "signup_date", F.when(known, ~F.coalesce("stays", F.lit(False))).alias("churned_d90"), "plan", "channel",
            *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in MEASURES],
        )
    )


def churn_scores(behaviour: DataFrame, store_dir: str) -> DataFrame:
    """member_id, signup_date, churned_d90 and churn_score, the probability of churn, from early_behaviour rows.

    Members whose outcome is known are dealt to two halves by a hash of their
    id, and each half is scored by a model of the other. All others are scored
    by a model of both, which is stored as ``model`` under store_dir. The table
    ``ranking_quality`` there tells how well members are ranked by models that
    did not learn from them. Where the known outcomes don't hold both kinds,
    their mean is the score (0.5 without any), and no model is stored.
    """
    half = F.when(F.col("churned_d90").isNotNull(), F.pmod(F.xxhash64("member_id"), F.lit(2))).otherwise(2)
    rows = settled(behaviour.withColumn("part", half).withColumn("label", F.col("churned_d90").cast("double")))
    stages = [
        FeatureHasher(inputCols=["plan", "channel"], outputCol="groups", numFeatures=256),
        VectorAssembler(inputCols=[*MEASURES, "groups"], outputCol="inputs"),
        LogisticRegression(featuresCol="inputs", labelCol="label", regParam=0.001),
    ]
    scored = []
    for part in (0, 1, 2):
        learned, asked = rows.where(F.col("label").isNotNull() & (F.col("part") != part)), rows.where(F.col("part") == part)
        share = learned.agg(F.avg("label")).first()[0]
        if share is None or share in (0.0, 1.0):
            score = F.lit(0.5 if share is None else share)
        else:
            model = Pipeline(stages=stages).fit(learned)
            asked, score = model.transform(asked), vector_to_array("probability")[1]
            if part == 2:
                model.save(f"{store_dir}/model")
        scored.append(asked.select("member_id", "signup_date", "churned_d90", score.alias("churn_score")))
    result = settled(scored[0].union(scored[1]).union(scored[2]))
    _report_quality(result.where("churned_d90 is not null"), f"{store_dir}/ranking_quality")
    return result


def _report_quality(scored: DataFrame, path: str) -> None:
    """Store the number of members, their churned share, mean score and area under the ROC curve."""
    labelled = scored.select(F.col("churned_d90").cast("double").alias("label"), "churn_score")
    facts = labelled.agg(F.count(F.lit(1)).alias("members"), F.avg("label").alias("churned_share"), F.avg("churn_score").alias("mean_score"))
    share = facts.first()["churned_share"]
    area = None
    if share is not None and 0 < share < 1:
        area = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(labelled)
    facts.withColumn("area_under_roc", F.lit(area).cast("double")).write.parquet(path)

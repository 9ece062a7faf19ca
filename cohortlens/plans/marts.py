"""The two stored marts: full rebuilds with their data checks, and the demo
summary built from the same results.

Checks run on the stored tables after the write; failures are reported and
never repaired, and a failed check does not undo the write.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import ratio
from cohortlens.operators import adoption as ad
from cohortlens.operators import quality as qa
from cohortlens.operators import retention as rt
from cohortlens.sinks.tables import replace_table

log = logging.getLogger(__name__)

ADOPTION_TABLE = "fct_feature_adoption"
RETENTION_TABLE = "fct_retention_cohorts"


def check_report(stored: DataFrame, table_name: str, required, keys) -> DataFrame:
    """One row: table_name, n_rows, n_failed_checks (not-null checks with a
    NULL, plus the uniqueness check when a key repeats)."""
    required = list(required)
    nn = stored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        sum(
            (F.count_if(F.col(c).isNull()) > 0).cast("bigint") for c in required
        ).alias("nn_failed"),
    )
    dup = qa.check_unique(stored, keys).agg((F.count(F.lit(1)) > 0).cast("bigint").alias("uq_failed"))
    metrics = nn.select(
        F.lit("rows").alias("m"), F.col("n_rows").alias("v")
    ).unionByName(nn.select(F.lit("failed").alias("m"), F.col("nn_failed").alias("v"))).unionByName(
        dup.select(F.lit("failed").alias("m"), F.col("uq_failed").alias("v"))
    )
    return metrics.agg(
        F.sum(F.when(F.col("m") == "rows", F.col("v"))).cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("m") == "failed", F.col("v"))).cast("bigint").alias("n_failed_checks"),
    ).select(F.lit(table_name).alias("table_name"), "n_rows", "n_failed_checks")


def _log_failures(report: DataFrame) -> None:
    for row in report.collect():
        if row["n_failed_checks"]:
            log.warning("%s: %d check(s) failed", row["table_name"], row["n_failed_checks"])


def build_feature_adoption_mart(events: DataFrame, path: str, report: bool = True) -> DataFrame:
    """Rebuild the weekly adoption table at ``path`` in full and check it."""
    stored = replace_table(ad.weekly_adoption(events), path)
    if report:
        _log_failures(check_report(stored, ADOPTION_TABLE, qa.ADOPTION_REQUIRED, qa.ADOPTION_KEYS))
    return stored


def build_retention_mart(members: DataFrame, activity: DataFrame, path: str, report: bool = True) -> DataFrame:
    """Rebuild the cohort retention table at ``path`` in full and check it."""
    stored = replace_table(rt.retention_cohorts(members, activity), path)
    if report:
        _log_failures(check_report(stored, RETENTION_TABLE, qa.RETENTION_REQUIRED, qa.RETENTION_KEYS))
    return stored


def build_marts(events: DataFrame, members: DataFrame, activity: DataFrame, base_dir: str) -> DataFrame:
    """Store both marts under ``base_dir``, run all nine checks on the stored
    tables and report each table's row count and failed checks."""
    adoption = build_feature_adoption_mart(events, os.path.join(base_dir, ADOPTION_TABLE), report=False)
    retention = build_retention_mart(members, activity, os.path.join(base_dir, RETENTION_TABLE), report=False)
    return check_report(adoption, ADOPTION_TABLE, qa.ADOPTION_REQUIRED, qa.ADOPTION_KEYS).unionByName(
        check_report(retention, RETENTION_TABLE, qa.RETENTION_REQUIRED, qa.RETENTION_KEYS)
    )


def demo_summary(events: DataFrame, members: DataFrame, activity: DataFrame, top_k: int = 5) -> DataFrame:
    """The figures of the demo run as (section, item, value) rows: adoption
    and retention row counts, the top features and overall retention.

    Each result is reduced to one row that holds all its figures, so each raw
    table is read once and nothing is stored."""

    def figures(*rows: tuple) -> Column:
        return F.array(*(F.struct(F.lit(section).alias("section"), F.lit(item).alias("item"), value.cast("double").alias("value")) for section, item, value in rows))

    by_feature = ad.weekly_adoption(events).groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum("unique_users").alias("users"))
    adoption = by_feature.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.slice(F.array_sort(F.collect_list(F.struct((-F.col("users")).alias("less"), "feature"))), 1, top_k).alias("top")
    )
    top = F.transform("top", lambda x: F.struct(F.lit("top_features").alias("section"), x["feature"].alias("item"), (-x["less"]).cast("double").alias("value")))
    active = {n: f"active_d{n}" for n in rt.RETENTION_WINDOWS}
    cohorts = rt.retention_cohorts(members, activity).agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in ("cohort_size", *active.values())))
    overall = figures(("retention", "rows", F.col("n")), *(("overall", f"D{n}", ratio(c, "cohort_size")) for n, c in active.items()))
    return adoption.select(F.inline(F.concat(figures(("adoption", "rows", F.col("n"))), top))).union(cohorts.select(F.inline(overall)))

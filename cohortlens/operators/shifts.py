"""Weeks in which a feature's share of weekly users moved to a new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from cohortlens.functions import week_start

#: The shortest stretch on one level, in weeks.
MIN_WEEKS = 4
#: How much better the levels must fit for each further one.
PENALTY = 1.5


def weekly_shares(events: DataFrame) -> DataFrame:
    """feature, weeks and shares: each feature's part of all weekly users, from its first to its last week of use.

    events: member_id, feature and event_date, none of them null. Weeks without
    any event are left out; those in which only other features were used count as 0.
    The calendar of all weeks is one small row.
    """
    used = events.select("member_id", "feature", week_start("event_date").alias("week")).distinct()
    by_feature = used.groupBy("feature", "week").agg(F.count(F.lit(1)).alias("n"))
    everyone = used.select("member_id", "week").distinct().groupBy("week").agg(F.count(F.lit(1)).alias("n"))
    calendar = everyone.agg(F.sort_array(F.collect_list(F.struct("week", "n")))).scalar()
    own = by_feature.groupBy("feature").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("users"), F.min("week").alias("first"), F.max("week").alias("last")
    )
    weeks = F.filter("calendar", lambda x: x["week"].between(F.col("first"), F.col("last")))
    share = lambda x: F.coalesce(F.try_element_at("users", x["week"]), F.lit(0)) / x["n"]
    return (
        own.withColumn("calendar", calendar).withColumn("calendar", weeks)
        .select("feature", F.col("calendar.week").alias("weeks"), F.transform("calendar", share).alias("shares"))
    )


def level_changes(values: np.ndarray) -> list[int]:
    """Where a series moves to a new level: the first position of each stretch but the first.

    Least in total are the squared distances from each stretch's mean and a
    penalty for each change, which grows with the series' usual change from one
    value to the next. Of equally good ways the one with fewer changes counts,
    then that with earlier ones.
    """
    n = len(values)
    if n < 2 * MIN_WEEKS or np.ptp(values) == 0:
        return []
    values = values - values.mean()
    penalty = PENALTY * math.log(n) * np.mean(np.diff(values) ** 2)
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values, values**2))
    # Sums of equal worth may differ in their last digits.
    same = 1e-12 * squares[-1]
    best: list[tuple[float, list[int]] | None] = [None] * (n + 1)
    for end in range(MIN_WEEKS, n + 1):
        for start in (0, *range(MIN_WEEKS, end - MIN_WEEKS + 1)):
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            total, cuts = (spread, []) if start == 0 else (best[start][0] + spread + penalty, [*best[start][1], start])
            now = best[end]
            if now is None or total < now[0] - same or (total <= now[0] + same and (len(cuts), cuts) < (len(now[1]), now[1])):
                best[end] = total, cuts
    return best[n][1]


@F.pandas_udf(ArrayType(IntegerType()))
def _changes(shares: pd.Series) -> pd.Series:
    return shares.map(level_changes)


def adoption_shifts(events: DataFrame) -> DataFrame:
    """feature, shift_week, share_before, share_after and change: a row for each change of a feature's level.

    events: as for weekly_shares. Python sees one short series per feature.
    """
    cuts = F.concat(F.array(F.lit(0)), _changes("shares"), F.array(F.size("shares")))
    mean = lambda a, b: F.aggregate(F.slice("shares", a + 1, b - a), F.lit(0.0), lambda x, y: x + y) / (b - a)
    at = lambda k: F.get("cuts", k)
    found = (
        weekly_shares(events).withColumn("cuts", cuts).where(F.size("cuts") > 2)
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.size("cuts") - 2)))
    )
    k = F.col("k")
    return found.select(
        "feature", F.get("weeks", at(k)).alias("shift_week"), mean(at(k - 1), at(k)).alias("share_before"), mean(at(k), at(k + 1)).alias("share_after"),
    ).withColumn("change", F.col("share_after") - F.col("share_before"))

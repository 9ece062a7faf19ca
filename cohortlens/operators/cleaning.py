"""Preparing the event log: unusable rows apart, feature names unified, one row per event."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

EVENT_KEYS = ["member_id", "event_date", "feature", "event_name"]


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda x: unicodedata.normalize("NFC", x), na_action="ignore")


def unified_feature(name: Column) -> Column:
    """The name in lower case and Unicode form NFC, with one _ for each inner run of white space and none around it."""
    spaced = F.regexp_replace(F.regexp_replace(name, r"(?U)^\s+|\s+\z", ""), r"(?U)\s+", "_")
    lower = F.lower(spaced)
    # ASCII names are composed already, so only the others go to Python.
    return F.coalesce(_composed(F.when(F.octet_length(lower) > F.char_length(lower), lower)), lower)


def split_feature_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) of the event log.

    Clean: one row per member, date, unified feature and event name (nulls
    equal), with the arrival of its earliest copy and n_copies. Quarantine:
    the other rows as they came, with the first ``reason`` that fits:
    'missing' (no member, date or feature), 'default_date' (1970-01-01) or
    'future_date' (over a day after arrival).
    """
    rows = events.select(*EVENT_KEYS, "received_at").withColumn("unified", unified_feature(F.col("feature")))
    missing = F.col("member_id").isNull() | F.col("event_date").isNull() | F.coalesce(F.col("unified") == "", F.lit(True))
    reason = (
        F.when(missing, "missing")
        .when(F.col("event_date") == F.lit(dt.date(1970, 1, 1)), "default_date")
        .when(F.datediff("event_date", F.to_date("received_at")) > 1, "future_date")
    )
    rows = rows.withColumn("reason", reason)
    clean = (
        rows.where("reason is null")
        .withColumn("feature", F.col("unified"))
        .groupBy(*EVENT_KEYS)
        .agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("n_copies"))
    )
    return clean, rows.where("reason is not null").drop("unified")

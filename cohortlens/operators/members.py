"""One row per member from the registrations as exported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cleaning import unified_feature

_TEXTS = ("plan_type", "acquisition_channel")


def _unified(members: DataFrame) -> DataFrame:
    """members with plan and channel names in one spelling; empty ones are null."""
    return members.withColumns({c: F.nullif(unified_feature(F.col(c)), F.lit("")) for c in _TEXTS})


def merge_members(members: DataFrame) -> DataFrame:
    """member_id, plan_type, acquisition_channel, signup_date, n_rows and conflicting of each member.

    signup_date is the earliest one. Plan and channel each come from the row
    with the earliest date that has one, rows without a date last; of several
    such rows, the first value in code-point order counts. conflicting tells
    whether the rows disagree in any of the three; a null disagrees with nothing.
    Rows without member_id are left out.
    """

    def first(c: str) -> Column:
        dated = F.struct(F.col("signup_date").isNull().alias("undated"), "signup_date", c)
        return F.min(F.when(F.col(c).isNotNull(), dated))[c].alias(c)

    differ = [F.coalesce(F.min(c) < F.max(c), F.lit(False)) for c in (*_TEXTS, "signup_date")]
    return (
        _unified(members.where("member_id is not null")).groupBy("member_id")
        .agg(*map(first, _TEXTS), F.min("signup_date").alias("signup_date"), F.count(F.lit(1)).alias("n_rows"), (differ[0] | differ[1] | differ[2]).alias("conflicting"))
    )


#: Names are unified as by unified_feature. Ties of date go to the first name.
MERGED_MEMBERS = """
WITH named AS (
    SELECT member_id, signup_date, nullif(nfc_normalize(lower(regexp_replace(regexp_replace(plan_type, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g'), '[\\s\\x{00A0}]+', '_', 'g'))), '') AS plan_type,
           nullif(nfc_normalize(lower(regexp_replace(regexp_replace(acquisition_channel, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g'), '[\\s\\x{00A0}]+', '_', 'g'))), '') AS acquisition_channel
    FROM members WHERE member_id IS NOT NULL
),
clean AS (
    SELECT member_id, first(plan_type ORDER BY signup_date NULLS LAST, plan_type) FILTER (WHERE plan_type IS NOT NULL) AS plan_type,
           first(acquisition_channel ORDER BY signup_date NULLS LAST, acquisition_channel) FILTER (WHERE acquisition_channel IS NOT NULL) AS acquisition_channel,
           min(signup_date) AS signup_date, count(*) AS n_rows,
           count(DISTINCT plan_type) > 1 OR count(DISTINCT acquisition_channel) > 1 OR count(DISTINCT signup_date) > 1 AS conflicting
    FROM named GROUP BY member_id
)
"""
CLEAN_MEMBERS_SQL = MERGED_MEMBERS + "SELECT * FROM clean"

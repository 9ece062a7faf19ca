"""Stored intermediate rows, and broadcasts of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import settled

__all__ = ["broadcast_if_small", "settled"]


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """df with a broadcast hint if it has at most max_rows rows, which must be narrow.

    Beyond that Spark joins the same rows by a shuffle; the result is the same.
    """
    return F.broadcast(df) if df.count() <= max_rows else df

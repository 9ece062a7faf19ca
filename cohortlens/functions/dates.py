"""Calendar helpers. Weeks start on Monday; dates are UTC calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(d) -> Column:
    """The Monday (a DATE) of the week holding ``d``."""
    return F.trunc(_col(d), "week")


def month_start(d) -> Column:
    """The first day (a DATE) of the month holding ``d``."""
    return F.trunc(_col(d), "month")


def epoch_millis_of_date(d) -> Column:
    """Midnight UTC of a DATE in epoch milliseconds (BIGINT)."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(MILLIS_PER_DAY).cast("bigint")

"""Rates of whole-number counts, computed exactly where rounding matters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den`` as DOUBLE, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def _whole_quotient(n: Column, d: Column) -> Column:
    """``n / d`` without its fraction, exact for any size; NULL when ``d`` is 0."""
    return F.call_function("div", n - F.try_mod(n, d), F.nullif(d, F.lit(0)))


def ratio_rounded_half_up(num, den, digits: int = 3) -> Column:
    """``num / den`` rounded to ``digits`` places, exact halves up.

    Rounds the exact fraction with integer arithmetic, so 201/400 gives 0.503
    however the quotient would print as a double. NULL when ``den`` is 0.
    """
    scale = 10 ** digits
    n = _col(num).cast("bigint")
    d = _col(den).cast("bigint")
    # floor((scale * n / d) + 1/2) == (2 * scale * n + d) div (2 * d)
    return F.when(d > 0, _whole_quotient(n * (2 * scale) + d, d * 2).cast("double") / F.lit(float(scale)))


def percent_label_half_even(num, den) -> Column:
    """``100 * num / den`` rounded to a whole number, exact halves to even,
    followed by ``%`` ("12%" for 1/8). NULL when ``den`` is 0 or NULL."""
    n = _col(num).cast("bigint") * 100
    d = _col(den).cast("bigint")
    q = _whole_quotient(n, d)
    r = n - q * d
    twice = r * 2
    rounded = (
        F.when(twice > d, q + 1)
        .when(twice < d, q)
        .otherwise(q + F.pmod(q, F.lit(2)))
    )
    return F.when(d > 0, F.concat(rounded.cast("string"), F.lit("%")))

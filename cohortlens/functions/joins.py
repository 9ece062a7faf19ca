"""Joins in which NULL keys equal each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner", keep_right_keys: bool = False) -> DataFrame:
    """Join on keys with NULL equal to NULL, as NULL weeks, plans and sources are real groups.

    Right-side keys come back as ``_r_<key>`` if kept.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti") or keep_right_keys:
        return out
    return out.drop(*[f"_r_{k}" for k in keys])

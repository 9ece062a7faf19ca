"""Column expressions shared by the operators (all JVM-side built-ins)."""

from cohortlens.functions.dates import (
    epoch_millis_of_date,
    month_start,
    week_start,
)
from cohortlens.functions.ratios import (
    percent_label_half_even,
    ratio,
    ratio_rounded_half_up,
)

__all__ = [
    "epoch_millis_of_date",
    "month_start",
    "percent_label_half_even",
    "ratio",
    "ratio_rounded_half_up",
    "week_start",
]

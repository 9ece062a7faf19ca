"""Grouping the rows of large tables in tasks that need little memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: A task that groups rows may have to keep each of them.
ROWS_PER_TASK = 1_000_000


def tasks_for(rows: DataFrame) -> int:
    """Tasks that rows should be dealt to before they are grouped; 0 if there are few."""
    n = rows.count()
    return 0 if n <= ROWS_PER_TASK else max(math.ceil(n / ROWS_PER_TASK), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def spread(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """The same rows, those with equal keys in one of so many tasks (0: as they are).

    A scan gives each task more rows as tables grow. Rows dealt out first are
    grouped or joined by these keys in as much memory as ever.
    """
    return rows.repartition(tasks, *keys) if tasks else rows

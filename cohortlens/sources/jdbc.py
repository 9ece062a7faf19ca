"""Raw tables from an external SQL database, read in parallel slices.

The database only serves rows: each table is read as ``num_partitions``
range slices of a numeric column (one query per slice, run by the
executors), bound to the declared columns, and every aggregation then runs
in the cluster. Credentials come from the connection properties passed in,
never from the plan text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import ensure_utc
from cohortlens.sources.tables import bind_columns


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """One raw table (named as in ``DECLARED_COLUMNS``) read over JDBC in
    ``num_partitions`` slices of ``partition_column`` between the bounds.
    Rows outside the bounds are still read, by the first and last slices."""
    ensure_utc(spark)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return bind_columns(reader.load(), table)


def member_id_bounds(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest member_id of a table, from one pushed-down
    aggregate query (a single row comes back)."""
    query = f"(SELECT MIN(member_id) AS lo, MAX(member_id) AS hi FROM {table}) bounds"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    row = reader.load().select(F.col("lo").cast("bigint"), F.col("hi").cast("bigint")).first()
    return (row[0] or 0, row[1] or 0)


def read_member_tables_jdbc(
    spark: SparkSession, url: str, num_partitions: int, properties: dict | None = None
) -> dict[str, DataFrame]:
    """members, daily_metrics and feature_events, each sliced by member_id."""
    out = {}
    for table in ("members", "daily_metrics", "feature_events"):
        lo, hi = member_id_bounds(spark, url, table, properties)
        out[table] = read_jdbc(spark, url, table, "member_id", lo, hi + 1, num_partitions, properties)
    return out

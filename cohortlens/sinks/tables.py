"""Stored tables: Parquet folders replaced in full or per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` in full and return it read back.

    Plain Parquet replacement is not atomic: a reader may see a gap while the
    job runs. A table format with atomic commits removes the gap.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Rewrite only the partitions of ``path`` that ``df`` holds rows for
    (dynamic partition overwrite); other partitions stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )

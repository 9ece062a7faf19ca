"""URL filtering by dated lists: each capture is judged by the entries in force when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.joins import join_null_safe
from cohortlens.llm.storage import broadcast_if_small, settled


def list_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, pattern, valid_from, valid_to) from dated changes.

    entries: list_name, pattern, listed (true: added, false: removed) and date.
    An entry is in force from the day it is added up to, not including, the day
    of the pattern's next change; valid_to is null if there is none. Of changes
    on one day, an addition counts. Changes with a null are ignored.
    """
    changes = entries.dropna(subset=["list_name", "pattern", "listed", "date"])
    changes = changes.groupBy("list_name", F.lower("pattern").alias("pattern"), "date").agg(F.max("listed").alias("listed"))
    following = F.lead("date").over(Window.partitionBy("list_name", "pattern").orderBy("date"))
    return changes.withColumn("valid_to", following).where("listed").select("list_name", "pattern", F.col("date").alias("valid_from"), "valid_to")


def url_patterns(url: Column) -> Column:
    """All list patterns that match a URL.

    These are its host, the domains above it, and host/path for each folder of
    its path and for the path itself. Scheme, port, query and fragment don't count.
    """
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    path = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1))
    labels, folders = F.split(host, r"\."), F.split(F.rtrim(path, F.lit("/")), "/")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    below = F.transform(F.sequence(F.lit(1), F.size(folders)), lambda k: F.concat(host, F.array_join(F.slice(folders, 1, k), "/")))
    return F.when(host != "", F.array_distinct(F.concat(above, below))).otherwise(F.array().cast("array<string>"))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """captures with blocked, and list_name, pattern and valid_from of the entry that blocks.

    captures: url and fetched, a date; all columns are kept but those that have
    the names of new ones. Of several entries
    in force, the latest counts, then the longest pattern, then the first list.
    A capture without url or date, or with a url that has no host, is not blocked.

    Equal URLs fetched on one day are judged once, so a much fetched host takes
    no more rows than it has pages and days.
    """
    asked = captures.select("url", "fetched").dropna().distinct()
    intervals = settled(list_intervals(entries))
    patterns = asked.select("url", "fetched", F.explode(url_patterns(F.col("url"))).alias("pattern"))
    # Every URL has a top-level domain. They needn't travel if no list blocks a whole one.
    if intervals.where(~F.contains("pattern", F.lit("."))).isEmpty():
        patterns = patterns.where(F.contains("pattern", F.lit(".")))
    found = (
        patterns.join(broadcast_if_small(intervals), "pattern")
        .where((F.col("fetched") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched") < F.col("valid_to"))))
        .groupBy("url", "fetched")
        .agg(F.min(F.struct(-F.unix_date("valid_from"), -F.length("pattern"), "list_name", "pattern", "valid_from")).alias("entry"))
        .select("url", "fetched", F.struct("entry.list_name", "entry.pattern", "entry.valid_from").alias("_entry"))
    )
    rest = [c for c in captures.columns if c not in ("blocked", "list_name", "pattern", "valid_from")]
    return join_null_safe(captures.select(F.struct(*rest).alias("capture"), "url", "fetched"), found, ["url", "fetched"], "left").select(
        "capture.*", F.col("_entry").isNotNull().alias("blocked"), "_entry.list_name", "_entry.pattern", "_entry.valid_from"
    )

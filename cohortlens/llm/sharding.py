"""Sharding by a k-d tree over document metadata, into shards of near equal bytes."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import settled

#: Quantiles of a node's rows, or of those around its median, that its cut is chosen from.
QUANTILES = 500
#: Low bits of a key that tell rows of equal text apart.
ROW_BITS = 14
#: A cut is sought until it is off by this share of a shard at most.
TOLERANCE = 0.01
#: About so many rows of a shard are numbered by one task.
CHUNK_ROWS = 100_000


@dataclass
class _Group:
    """Rows of equal text that stay together."""

    text_crc32: int
    size: int
    bytes: int


@dataclass
class _Node:
    """Shards first to first + shards - 1: a leaf, or cut at a key of one dimension.

    Its groups are no points of the tree. Each goes to one side as a whole, and the cut makes up for it.
    """

    first: int
    shards: int
    groups: list[_Group] = field(default_factory=list)
    dimension: str = ""
    cut: int = 0
    low: _Node | None = None
    high: _Node | None = None

    def place(self) -> Column:
        """The first shard of the leaf that a row belongs to."""
        if self.low is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) <= self.cut, self.low.place()).otherwise(self.high.place())

    def deal(self, points: int) -> float:
        """Deal the groups to both sides, the largest first, to where more room is left. Returns what the low side needs of the points' bytes."""
        share = (points + sum(x.bytes for x in self.groups)) / self.shards
        room = {id(x): share * x.shards for x in (self.low, self.high)}
        for group in sorted(self.groups, key=lambda x: (-x.bytes, x.text_crc32)):
            side = max(self.low, self.high, key=lambda x: room[id(x)])
            side.groups.append(group)
            room[id(side)] -= group.bytes
        return min(max(0.0, room[id(self.low)]), points)

    def leaves(self) -> list[_Node]:
        return [self] if self.low is None else self.low.leaves() + self.high.leaves()


def kd_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of each row, in shards of near equal size.

    docs: doc_id and text; other columns are ignored. The dimensions are a
    text's length and its share of bytes beyond ASCII, which tells scripts
    apart. Nodes are split at the weighted median of the dimension that is
    widest there. size is the text's UTF-8 bytes plus 16; null texts count as
    empty. slot numbers a shard's rows from 0 without gaps.

    Equal texts share a shard, unless they alone are larger than one. Rows that
    agree in doc_id and text stay together.
    """
    text = F.coalesce("text", F.lit(""))
    length, chars = F.octet_length(text), F.char_length(text)
    # A dimension's key orders by its value, then by text, then by id, so that a median can fall within any tie.
    rest = F.shiftleft(F.crc32(text.cast("binary")), ROW_BITS) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << ROW_BITS))
    keys = {
        "by_length": F.least(F.log2(length + 1.0) * 2048, F.lit(65535)),
        "by_script": (length - chars) * 65535 / F.greatest(length, F.lit(1)),
    }
    rows = settled(
        docs.select(
            "doc_id", (length + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            *((F.shiftleft(F.floor(value).cast("long"), 32 + ROW_BITS) + rest).alias(name) for name, value in keys.items()),
        )
    )
    groups = _large_groups(rows, shards)
    columns = ["doc_id", "size", "text_crc32"]
    if not groups:
        return _numbered(rows.select(*columns, _grow(rows, list(keys), _Node(0, shards)).place().alias("shard")))
    spark = docs.sparkSession
    known = F.broadcast(spark.createDataFrame([(x.text_crc32, x.size) for x in groups], "text_crc32 long, size long"))
    points = rows.join(known, ["text_crc32", "size"], "left_anti")
    tree = _grow(points, list(keys), _Node(0, shards, groups))
    placed = [(x.text_crc32, x.size, leaf.first) for leaf in tree.leaves() for x in leaf.groups]
    together = rows.join(F.broadcast(spark.createDataFrame(placed, "text_crc32 long, size long, shard int")), ["text_crc32", "size"])
    return _numbered(points.select(*columns, tree.place().alias("shard")).union(together.select(*columns, "shard")))


def _large_groups(rows: DataFrame, shards: int) -> list[_Group]:
    """Groups of equal texts too large for a cut beside them to be even, but not larger than a shard. There are at most shards / TOLERANCE."""
    shard = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    sizes = rows.groupBy("text_crc32", "size").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    return [_Group(r["text_crc32"], r["size"], r["bytes"]) for r in sizes.where((F.col("n") > 1) & F.col("bytes").between(TOLERANCE * shard, shard)).collect()]


def _grow(rows: DataFrame, dimensions: list[str], root: _Node) -> _Node:
    """Split all nodes of a level at once: one pass finds quantiles of their keys, one the bytes between them.

    Few long rows may hold most bytes, all within one quantile. Both passes are
    then repeated among the rows between the two cuts around the median.
    """
    spread: dict[str, int] = {}
    points = [k / QUANTILES for k in range(QUANTILES + 1)]
    while open_nodes := [x for x in root.leaves() if x.shards > 1]:
        placed = rows.withColumn("node", root.place())
        quantiles = [F.percentile_approx(c, points, 10 * QUANTILES).alias(c) for c in dimensions]
        found = {r["node"]: r for r in placed.groupBy("node").agg(*quantiles).collect()}
        bounds = {}
        for node in open_nodes:
            node.low = _Node(node.first, node.shards // 2)
            node.high = _Node(node.first + node.low.shards, node.shards - node.low.shards)
            node.dimension = dimensions[0]
            if stats := found.get(node.first):
                width = {c: stats[c][-1] - stats[c][0] for c in dimensions}
                spread = spread or width
                node.dimension = max(dimensions, key=lambda c: width[c] / max(spread[c], 1))
                keys = np.array(stats[node.dimension], dtype=np.int64)
                bounds[node.first] = dimensions.index(node.dimension), np.unique(np.concatenate((keys, keys | ((1 << ROW_BITS) - 1))))
        between = _bytes_between(placed, dimensions, bounds)
        needs = {x.first: x.deal(int(between[x.first].sum()) if x.first in bounds else 0) for x in open_nodes}
        medians = {x.first: _Median(x, bounds[x.first][1], between[x.first], needs[x.first]) for x in open_nodes if x.first in bounds}
        wide = medians
        while wide := {first: x for first, x in wide.items() if not x.is_close()}:
            bounds = _inner_bounds(placed, dimensions, wide)
            wide = {first: wide[first] for first in bounds}
            if wide:
                between = _bytes_between(_around(placed, wide), dimensions, bounds)
                for first, median in wide.items():
                    median.refine(bounds[first][1], between[first])
        for median in medians.values():
            median.cut()
    return root


class _Median:
    """The cuts known for a node, with the bytes up to each, and where among them the weighted median lies."""

    def __init__(self, node: _Node, cuts: np.ndarray, between: np.ndarray, target: float) -> None:
        self.node, self.cuts, self.upto, self.target = node, cuts, np.cumsum(between)[:len(cuts)], target
        self.tolerance = TOLERANCE * (between.sum() + sum(x.bytes for x in node.groups)) / node.shards
        self._enclose()

    def _enclose(self) -> None:
        """The median is above the key low, which has base bytes up to it, and not above high."""
        at = min(int(np.searchsorted(self.upto, self.target)), len(self.cuts) - 1)
        self.high = int(self.cuts[at])
        self.low, self.base = (int(self.cuts[at - 1]), int(self.upto[at - 1])) if at else (-1, 0)

    def _best(self) -> tuple[int, float, float]:
        """The best cut between two texts, how far it is off, and how far the best of all cuts is."""
        off = np.abs(self.upto - self.target)
        whole = np.flatnonzero(self.cuts & ((1 << ROW_BITS) - 1) == (1 << ROW_BITS) - 1)
        best = whole[off[whole].argmin()]
        return int(best), off[best], off.min()

    def is_close(self) -> bool:
        return self._best()[1] <= self.tolerance or self.high - self.low <= 1

    def refine(self, cuts: np.ndarray, between: np.ndarray) -> None:
        known = np.concatenate((self.cuts, cuts))
        self.cuts, first = np.unique(known, return_index=True)
        self.upto = np.concatenate((self.upto, self.base + np.cumsum(between)[:len(cuts)]))[first]
        self._enclose()

    def cut(self) -> None:
        """Cut where the bytes are shared in proportion to the shards, if possible between two texts."""
        best, off, least = self._best()
        if off > max(least, self.tolerance):
            best = np.abs(self.upto - self.target).argmin()
        self.node.cut = int(self.cuts[best])


def _around(placed: DataFrame, medians: dict[int, _Median]) -> DataFrame:
    """The rows between the two cuts around each node's median."""
    inside = (
        (F.col("node") == first) & (F.col(x.node.dimension) > x.low) & (F.col(x.node.dimension) <= x.high) for first, x in medians.items()
    )
    return placed.where(reduce(lambda a, b: a | b, inside))


def _inner_bounds(placed: DataFrame, dimensions: list[str], medians: dict[int, _Median]) -> dict[int, tuple[int, np.ndarray]]:
    """Quantiles of the keys around each node's median, for nodes that have more than one key there."""
    points = [k / QUANTILES for k in range(QUANTILES + 1)]
    low = reduce(lambda a, x: a.when(F.col("node") == x[0], x[1].low), medians.items(), F)
    key = reduce(lambda a, x: a.when(F.col("node") == x[0], F.col(x[1].node.dimension)), medians.items(), F)
    # Quantiles are found as doubles, which hold small distances exactly but not whole keys.
    found = (
        _around(placed, medians).select("node", (key - low).alias("above")).groupBy("node")
        .agg(F.min("above").alias("least"), F.max("above").alias("most"), F.percentile_approx("above", points, 10 * QUANTILES).alias("above")).collect()
    )
    bounds = {}
    for r in found:
        if r["least"] < r["most"]:
            median = medians[r["node"]]
            keys = median.low + np.array([r["least"], *r["above"]], dtype=np.int64)
            keys = np.unique(np.concatenate((keys, keys | ((1 << ROW_BITS) - 1))))
            bounds[r["node"]] = dimensions.index(median.node.dimension), keys[(keys > median.low) & (keys < median.high)]
    return bounds


def _bytes_between(placed: DataFrame, dimensions: list[str], bounds: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """For each node in bounds, the bytes of its rows above each bound's predecessor and up to the bound."""

    @F.pandas_udf("int")
    def position(nodes: pd.Series, *keys: pd.Series) -> pd.Series:
        out = np.zeros(len(nodes), dtype=np.int32)
        for node in nodes.unique():
            here, (dimension, cuts) = (nodes == node).to_numpy(), bounds[node]
            out[here] = np.searchsorted(cuts, keys[dimension].to_numpy()[here])
        return pd.Series(out)

    sums = {node: np.zeros(len(cuts) + 1, dtype=np.int64) for node, (_, cuts) in bounds.items()}
    inside = placed.where(F.col("node").isin(list(bounds)))
    for r in inside.groupBy("node", position("node", *dimensions).alias("at")).agg(F.sum("size").alias("size")).collect():
        sums[r["node"]][r["at"]] = r["size"]
    return sums


def _numbered(placed: DataFrame) -> DataFrame:
    """placed with slot, a number from 0 within each shard; no task sorts a whole shard."""
    chunks = placed.count() // CHUNK_ROWS + 1
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(chunks)))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "chunk").agg(F.count("*").alias("n")).select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("slot", F.row_number().over(order) - 1).join(counts, ["shard", "chunk"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("start")).alias("slot"))
    )

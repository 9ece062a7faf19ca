"""Near-duplicate documents by tensored minhash tables, confirmed on full shingle sets.

A minhash table needs a key of several minhashes, and many tables are needed to
miss no pair. Here each key joins one short key from a left and one from a
right collection, so 8 + 8 short keys of three minhashes give 64 tables for 48
minhashes instead of 384. There are as many short keys as it takes for a pair
that is just similar enough to share a table with probability 0.999: 8 + 8 for
a similarity of 0.85, 11 + 11 for 0.8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.storage import settled
from cohortlens.llm.words import mixed, shingle_sets, text_blocks

SHINGLE_WORDS = 5
KEY_HASHES = 3
#: Chance that a pair just similar enough shares no table.
MISS = 0.001
#: Shingles hashed at a time, so that a very long text needs no more memory.
STRIDE = 1 << 13
BLOCK_SHINGLES = 1 << 19

_PRINT_SCHEMA = "doc_id long, n_shingles long, digest_a long, digest_b long, left array<long>, right array<long>"


def side_keys(percent: int) -> int:
    """Short keys that each side needs, so that a pair of that similarity is missed with probability MISS at most."""
    differs = 1 - (percent / 100) ** KEY_HASHES
    return next(n for n in count(1) if 1 - (1 - differs**n) ** 2 <= MISS)


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Each document with the class of documents it is linked to.

    docs: doc_id and text; other columns are ignored. Documents are linked if
    their sets of five-word shingles overlap by at least percent of their
    union, and a class holds all that links reach. Returns one row per row of
    docs: doc_id, n_shingles, component_id (the class's smallest doc_id) and
    kept (doc_id = component_id).

    Null, empty and blank texts have no shingles and are classes of their own.
    A text of under five words is one shingle. Rows that repeat a doc_id are
    treated alike. A row without doc_id joins the class of its equal texts, if
    any has one, and is otherwise kept with a null component_id.
    """
    prints = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_printer(side_keys(percent)), _PRINT_SCHEMA)
    prints = settled(prints)
    equal = prints.where("n_shingles > 0").groupBy("digest_a", "digest_b").agg(F.min("doc_id").alias("rep"))
    sources = prints.join(equal, ["digest_a", "digest_b"])
    buckets = _buckets(sources.where("doc_id = rep").select("rep", "left", "right"))
    classes = _linked_classes(docs, buckets, percent)
    component = F.coalesce("component", "rep", "doc_id")
    return (
        prints.select("doc_id", "n_shingles", "digest_a", "digest_b")
        .join(equal.join(classes, "rep", "left"), ["digest_a", "digest_b"], "left")
        .select(
            "doc_id", "n_shingles", component.alias("component_id"),
            F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
        )
    )


def _printer(n_keys: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: the shingle set's size and digest, and n_keys short keys of each side."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_hashes = 2 * n_keys * KEY_HASHES
        steps = mixed(np.arange(1, 2 * n_hashes + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        factors, shifts = steps[:n_hashes, None] | np.uint64(1), steps[n_hashes:, None]
        for batch in batches:
            sizes, digests, keys = [], [], []
            for _, data, starts in text_blocks(batch.column("text")):
                for found in shingle_sets(data, starts, SHINGLE_WORDS):
                    least = np.full(n_hashes, np.iinfo(np.uint64).max, dtype=np.uint64)
                    for k in range(0, len(found), STRIDE):
                        np.minimum(least, (found[k:k + STRIDE] * factors + shifts).min(axis=1), out=least)
                    sizes.append(len(found))
                    digests.append((mixed(found).sum(dtype=np.uint64), mixed(~found).sum(dtype=np.uint64)))
                    keys.append(least)
            triples = np.array(keys, dtype=np.uint64).reshape(-1, KEY_HASHES)
            short = np.zeros(len(triples), dtype=np.uint64)
            for k in range(KEY_HASHES):
                short = mixed(short + triples[:, k])
            short = short.view(np.int64).reshape(-1, 2, n_keys)
            digests = np.array(digests, dtype=np.uint64).view(np.int64).reshape(-1, 2)
            ends = pa.array(np.arange(0, (len(sizes) + 1) * n_keys, n_keys, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                    *(pa.ListArray.from_arrays(ends, pa.array(short[:, side].ravel())) for side in (0, 1)),
                ],
                names=["doc_id", "n_shingles", "digest_a", "digest_b", "left", "right"],
            )

    return prints


def _buckets(sources: DataFrame) -> DataFrame:
    """(bucket, rep) for all table keys that different texts share.

    Tables often hold the same group of texts; one of such buckets is enough.
    """
    keys = (
        sources.select("rep", F.posexplode("left").alias("i", "a"), "right")
        .select("rep", "i", "a", F.posexplode("right").alias("j", "b"))
        .select(F.xxhash64("i", "a", "j", "b").alias("bucket"), "rep")
    )
    shared = (
        keys.groupBy("bucket")
        .agg(F.min("rep").alias("first"), F.max("rep").alias("last"), F.sum(F.xxhash64("rep").cast("double")).alias("group"),
             F.count("*").alias("size"))
        .where("first < last")
        .groupBy("first", "last", "size", F.round(F.col("group") / 1e9).alias("group"))
        .agg(F.min("bucket").alias("bucket"))
    )
    return settled(keys.join(shared.select("bucket"), "bucket"))


def _linked_classes(docs: DataFrame, buckets: DataFrame, percent: int) -> DataFrame:
    """(rep, component) of the texts in buckets.

    A bucket may hold a large part of all texts, so its pairs are not listed.
    First each bucket's members are compared with its most central one, which
    meets the most texts over all buckets: among edited copies of a text, that
    is the text itself. A link can then only be missing where a member is
    outside the central one's class; such outsiders are compared with all
    members, block by block.
    """
    reps = buckets.select("rep").distinct()
    sets = (
        docs.select(F.col("doc_id").cast("long").alias("rep"), "text")
        .join(reps, "rep", "left_semi").dropDuplicates(["rep"])
        .mapInArrow(_sets, "rep long, n long, shingles binary")
    )
    sets = settled(sets)
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size"))
    # The hash in the low bits makes the most central member the only one.
    central = F.shiftleft(F.sum("size"), 20) + F.pmod(F.xxhash64("rep"), F.lit(1 << 20))
    weights = buckets.join(sizes, "bucket").groupBy("rep").agg(central.alias("central"))
    placed = buckets.join(weights, "rep")
    centres = placed.groupBy("bucket").agg(F.max("central").alias("central"))
    centres = settled(placed.join(centres, ["bucket", "central"]).select("bucket", F.col("rep").alias("centre")))

    pairs = (
        buckets.join(centres, "bucket").where("rep != centre")
        .select(F.least("rep", "centre").alias("a"), F.greatest("rep", "centre").alias("b")).distinct()
    )
    classes = reps.select("rep", F.col("rep").alias("component"))
    classes = settled(_merged(classes, _confirmed(pairs, sets, percent)))
    return _merged(classes, _outside_links(buckets, centres, classes, sets, percent))


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """classes joined by links between their components."""
    joined = connected_components(links).toDF("component", "joined")
    return classes.join(joined, "component", "left").select("rep", F.coalesce("joined", "component").alias("component"))


def _outside_links(buckets: DataFrame, centres: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components, from buckets whose members are not all in their central member's class.

    Buckets with the same central class make up one group. Its outsiders and
    its members are each dealt to blocks of about BLOCK_SHINGLES shingles, and
    each block of outsiders meets each block of members in a task of its own.
    """
    groups = centres.join(classes.toDF("centre", "around"), "centre").select("bucket", "around")
    placed = settled(buckets.join(groups, "bucket").join(classes, "rep").select("around", "rep", "component").distinct())
    outside = placed.where("component != around")
    blocks = [
        x.join(sets.select("rep", "n"), "rep").groupBy("around").agg((F.floor(F.sum("n") / BLOCK_SHINGLES) + 1).alias(name))
        for x, name in ((outside, "outside_blocks"), (placed, "member_blocks"))
    ]
    blocks = settled(blocks[0].join(blocks[1], "around"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        met = F.explode(F.sequence(F.lit(1).cast("long"), f"{other}_blocks")).alias(f"{other}_block")
        block = (F.pmod(F.xxhash64("rep"), F.col(f"{own}_blocks")) + 1).alias(f"{own}_block")
        return rows.join(blocks, "around").join(sets, "rep").select("around", "component", "n", "shingles", F.lit(own == "outside").alias("is_outside"), block, met)

    def compare(block: pa.Table) -> pa.Table:
        asks = np.array(block.column("is_outside"))
        components, lengths = np.array(block.column("component")), np.array(block.column("n"))
        found = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in block.column("shingles")]
        members = np.flatnonzero(~asks)
        shingles = np.concatenate([found[k] for k in members] or [np.zeros(0, np.uint64)])
        order = np.argsort(shingles, kind="stable")
        shingles, owners = shingles[order], np.repeat(np.arange(len(members)), lengths[members])[order]
        links = set()
        for k in np.flatnonzero(asks):
            low, high = (np.searchsorted(shingles, found[k], side) for side in ("left", "right"))
            at = np.repeat(high - np.cumsum(high - low), high - low) + np.arange((high - low).sum())
            common = np.bincount(owners[at], minlength=len(members))
            linked = 100 * common >= percent * (lengths[k] + lengths[members] - common)
            links |= {(int(components[k]), int(x)) for x in np.unique(components[members[linked]]) if x != components[k]}
        return pa.table([pa.array([x[side] for x in links], pa.int64()) for side in (0, 1)], names=["a", "b"])

    return (
        dealt(outside, "outside", "member").unionByName(dealt(placed, "member", "outside"))
        .groupBy("around", "outside_block", "member_block").applyInArrow(compare, "a long, b long")
    )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, starts in text_blocks(batch.column("text")):
            sets = list(shingle_sets(data, starts, SHINGLE_WORDS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("rep").slice(row, len(sets)), pa.array(map(len, sets), pa.int64()),
                 pa.array([x.tobytes() for x in sets], pa.binary())],
                names=["rep", "n", "shingles"],
            )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap by percent of their union."""

    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                both = np.sort(np.concatenate((a, b)))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    near = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return (
        pairs.join(sets.toDF("a", "n_a", "set_a"), "a").join(sets.toDF("b", "n_b", "set_b"), "b").where(near)
        .select("a", "b", "set_a", "set_b").mapInArrow(overlaps, "a long, b long")
    )

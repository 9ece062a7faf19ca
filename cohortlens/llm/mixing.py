"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give, say, 1.4 times its words takes every document once
and 0.4 of each document's words besides. Pivotal rounding makes these parts
whole: two documents meet, and words move at random from one to the other until
one of them is taken in full or not at all. The other meets the next. No meeting
changes the number of words taken, and each document keeps its expected share.
Small blocks of documents do this in parallel; what is left of each block meets
in the next level of a reduction tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.joins import join_null_safe
from cohortlens.llm.storage import settled

WORD = r"[^\x20\x09-\x0D]+"
#: About so many documents, or rests of blocks, meet in one block.
BLOCK = 64


def mixing_targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float = 1.0, max_copies: int = 3) -> DataFrame:
    """(source, units, source_size, target) from rows with source, units and size.

    Sources in code point order, null last, weigh weights in turn. They share
    total_share of all words by weight. A target stops at max_copies times its
    source's words; the others share the excess by weight until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = sizes.groupBy("source").agg(F.count("*").alias("units"), F.sum("size").alias("source_size"))
    cap, ratio = max_copies * F.col("source_size"), F.col("cap") / F.col("weight")
    # Sources reach their cap in order of cap / weight. The level is what each
    # unit of weight gets once the right number of them has.
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    capped = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sources.withColumn("weight", weight).withColumn("cap", cap).withColumn("ratio", ratio)
        .withColumn("total", total_share * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - capped) / open_weight)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
        .select("source", "units", "source_size",
                F.least(F.col("cap").cast("double"), F.coalesce("level", F.lit(float("inf"))) * F.col("weight")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), seed: int = 7) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies, taken.

    docs: doc_id, text and source; other columns are ignored. size is the
    number of words, target that of the document's source, taken the words
    taken, repeats counted. A source's words taken differ from its target by at
    most half a document. The same rows and seed give the same mix.

    Texts that are null, empty or blank have size 0 and are never taken. Rows
    that agree in doc_id, source and size, null ids included, are taken alike.
    """
    sizes = settled(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    units = sizes.groupBy("source", "doc_id", "size").agg(F.count("*").alias("rows")).withColumnRenamed("size", "row_size")
    units = units.withColumn("size", F.col("row_size") * F.col("rows"))
    targets = settled(mixing_targets(units, weights))
    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    part = ((share - F.floor(share)) * F.col("size")).alias("mass")
    extra = _round_by_pivots(
        join_null_safe(units.where("size > 0"), targets, ["source"]).select("source", "units", "doc_id", "row_size", "size", part), seed
    )
    copies = F.when(F.col("size") > 0, F.floor(share) + F.coalesce("extra", F.lit(0))).otherwise(0).cast("int")
    taken = join_null_safe(sizes, extra.withColumnRenamed("row_size", "size"), ["source", "doc_id", "size"], "left")
    return (
        join_null_safe(taken, targets, ["source"])
        .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def _round_by_pivots(units: DataFrame, seed: int) -> DataFrame:
    """(source, doc_id, row_size, extra) with extra 0 or 1, from units with size and a mass of words below it."""
    unit = F.struct("doc_id", "row_size", F.col("size").cast("double").alias("size"), "mass")
    level, rest, done = 0, units.select("source", "units", unit.alias("unit")), []
    most = units.agg(F.max("units")).first()[0] or 0
    while True:
        level += 1
        blocks = F.ceil(F.col("units") / float(BLOCK) ** level)
        block = F.pmod(F.xxhash64("unit.doc_id", "unit.row_size", F.lit(seed + level)), blocks)
        met = settled(
            rest.groupBy("source", "units", block.alias("block")).agg(F.array_sort(F.collect_list("unit")).alias("met"))
            .select("source", "units", _meet(F.col("met"), seed).alias("met"))
        )
        done.append(met.select("source", F.explode("met.done").alias("unit")).select("source", "unit.*"))
        rest = met.select("source", "units", F.col("met.rest").alias("unit"))
        if most <= float(BLOCK) ** level:
            break
    last = rest.select("source", "unit.doc_id", "unit.row_size", (F.col("unit.mass") * 2 >= F.col("unit.size")).cast("int").alias("extra"))
    for part in done:
        last = last.union(part)
    return last


def _meet(units: Column, seed: int) -> Column:
    """Fold an array of units into those done, and the one that is left."""

    def merge(state: Column, new: Column) -> Column:
        old = state["rest"]
        room_old, room_new = old["size"] - old["mass"], new["size"] - new["mass"]
        gain, loss = F.least(room_old, new["mass"]), F.least(old["mass"], room_new)
        luck = F.pmod(F.xxhash64(old["doc_id"], new["doc_id"], F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
        old_gains = luck * (gain + loss) < loss
        old_done = F.when(old_gains, room_old <= new["mass"]).otherwise(old["mass"] <= room_new)
        extra = F.when(old_gains, old_done).otherwise(~old_done).cast("int")
        left = F.when(extra == 1, old["mass"] + new["mass"] - F.when(old_done, old["size"]).otherwise(new["size"])).otherwise(
            old["mass"] + new["mass"]
        )
        finished, stays = (lambda f: F.when(old_done, old[f]).otherwise(new[f])), (lambda f: F.when(old_done, new[f]).otherwise(old[f]))
        done = F.struct(finished("doc_id").alias("doc_id"), finished("row_size").alias("row_size"), extra.alias("extra"))
        rest = F.struct(stays("doc_id").alias("doc_id"), stays("row_size").alias("row_size"), stays("size").alias("size"), left.alias("mass"))
        return F.struct(F.concat(state["done"], F.array(done)).alias("done"), rest.alias("rest"))

    nothing = F.expr("cast(array() as array<struct<doc_id:bigint,row_size:bigint,extra:int>>)")
    start = F.struct(nothing.alias("done"), F.element_at(units, 1).alias("rest"))
    return F.aggregate(F.slice(units, 2, F.size(units)), start, merge)

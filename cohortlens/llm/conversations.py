"""Repair of damaged conversations by their cheapest edits.

A conversation should be empty, or user and assistant in turns, perhaps after a
system turn. Rows that are blank or said before have to go; other rows may be
kept, deleted or given another role, and empty rows may be inserted. The cheapest
edits are a shortest path (Viterbi) through the states that a conversation can be in.

A long conversation is cut into chunks that are solved at once. A chunk doesn't
know what it costs to go on from its end, so it first guesses that the
conversation ends there. Then it takes the costs that the next chunk found for its
start, and is solved again if these differ from its guess by more than a
constant. Costs forget what lies far ahead, so few chunks need more than one
such pass. The edits are traced in the same way from chunk to chunk, forwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.storage import settled

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
#: Rows of a chunk, as a power of two.
CHUNK_BITS = 12

_SPACE = " \t\n\x0b\f\r"
#: From each state, the state after a row whose role begins with s, u or a: at the start, after system, after user, after assistant.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_START = 1
#: A row's symbol is its role's initial (o: any other): lower case if it may stay, upper case if it may but is truncated, else a digit.
_ROLES = "suao"
_MUST_GO = "0123"

Costs = tuple[int, int, int, int]


class Repair(NamedTuple):
    """summary has a row for each conversation, turns the rows that are left of all."""

    summary: DataFrame
    turns: DataFrame


def _with_inserts(costs: list[float]) -> Costs:
    """The costs of each state if rows may be inserted first."""
    for _ in _NEXT:
        costs = [min([c, *(INSERT + costs[to] for role, to in _NEXT[k].items() if role in "ua")]) for k, c in enumerate(costs)]
    return tuple(int(x) for x in costs)


#: What each state costs at the end of a conversation.
FINAL = _with_inserts([0, float("inf"), float("inf"), 0])


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(initial, cost, next state) of what can be done with a row."""
    yield "D", DELETE, state
    if symbol not in _MUST_GO:
        extra = TRUNCATED if symbol.isupper() else 0
        for role, to in _NEXT[state].items():
            if role == symbol.lower():
                yield "K", extra, to
            elif role in "ua":
                yield "R", REROLE + extra, to


@cache
def _before(symbol: str, after: Costs) -> Costs:
    """The costs to the end from each state before a row, given those after it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in _edits(symbol, k)) for k in range(len(_NEXT))])


@cache
def _levelled(symbol: str, after: Costs) -> tuple[Costs, int]:
    costs = _before(symbol, after)
    return tuple(x - min(costs) for x in costs), min(costs)


@cache
def _least_edits(symbol: str, after: Costs, states: int) -> tuple[str, int]:
    """The ASCII-least initials up to and with a row's edit among the cheapest, and the set of states (as bits) they lead to."""
    here, audit = _before(symbol, after), ""
    while True:
        moves = [(letter, to) for k in range(len(_NEXT)) if states >> k & 1 for letter, cost, to in _edits(symbol, k) if here[k] == cost + after[to]]
        moves += [("I", to) for k in range(len(_NEXT)) if states >> k & 1 for role, to in _NEXT[k].items() if role in "ua" and here[k] == INSERT + here[to]]
        least = min(letter for letter, _ in moves)
        states = sum({1 << to for letter, to in moves if letter == least})
        audit += least
        if least != "I":
            return audit, states


def _last_inserts(states: int) -> str:
    """The inserts that complete a conversation from the cheapest of states."""
    return "I" * (min(FINAL[k] for k in range(len(_NEXT)) if states >> k & 1) // INSERT)


@F.pandas_udf(T.StructType([T.StructField("start", T.ArrayType(T.IntegerType())), T.StructField("cost", T.LongType())]))
def _solve(symbols: pd.Series, after: pd.Series) -> pd.DataFrame:
    """The costs from each state at a chunk's start to its end, without the least of them; and this."""
    found = []
    for rows, costs in zip(symbols, after, strict=True):
        costs, total = tuple(map(int, costs)), 0
        for symbol in reversed(rows):
            costs, more = _levelled(symbol, costs)
            total += more
        found.append((list(costs), total))
    return pd.DataFrame(found, columns=["start", "cost"])


@F.pandas_udf(T.StructType([T.StructField("audit", T.StringType()), T.StructField("end", T.IntegerType())]))
def _trace(symbols: pd.Series, after: pd.Series, states: pd.Series) -> pd.DataFrame:
    """The initials of a chunk's edits, and the states it may end in."""
    found = []
    for rows, costs, now in zip(symbols, after, states, strict=True):
        costs, ahead = tuple(map(int, costs)), []
        for symbol in reversed(rows):
            ahead.append(costs)
            costs, _ = _levelled(symbol, costs)
        audit, now = [], int(now)
        for symbol, costs in zip(rows, reversed(ahead), strict=True):
            letters, now = _least_edits(symbol, costs, now)
            audit.append(letters)
        found.append(("".join(audit), now))
    return pd.DataFrame(found, columns=["audit", "end"])


def repair_conversations(turns: DataFrame) -> Repair:
    """The cheapest repair of each conversation.

    turns: conv_id, turn, role and text; other columns are ignored. Rows are
    ordered by turn (nulls first), role and text. A row's first fault counts:
    blank (no text but white space), duplicate (role and text as in an earlier
    row) or truncated (the text doesn't end in one of .!?). A row that is kept or
    deleted keeps its place; deleting costs 2, another role 1, an empty new row
    5, and leaving a truncated row in 5.

    summary: conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate, truncated, illegal (neighbours whose roles may not
    follow each other), cost, and audit: the initials of the edits Delete, Insert,
    Keep and Rerole in order, the ASCII-least of the cheapest. turns: conv_id,
    position (ascending, with gaps), role, text and edit. Null roles and texts
    count as empty; rows without conv_id are one conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    # Ranges of rows, not of conversations: a very long one lies in many partitions.
    rows = settled(rows.repartitionByRange(*order).sortWithinPartitions(*order, "text").withColumn("at", F.monotonically_increasing_id()))
    marked = settled(_marked(rows))
    chunks = (
        marked.groupBy("conv_id", F.shiftright("at", CHUNK_BITS).alias("chunk"))
        .agg(F.min("at").alias("first"), F.array_sort(F.collect_list(F.struct("at", "symbol"))).alias("rows"))
        .select("conv_id", "chunk", "first", F.array_join(F.transform("rows", lambda x: x["symbol"]), "").alias("symbols"))
    )
    chunks = _traced(_solved(chunks))
    return Repair(_summary(marked, chunks), _repaired(rows, chunks))


def _marked(rows: DataFrame) -> DataFrame:
    """conv_id, turn, at, fault and symbol of each row."""
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    first = rows.groupBy("conv_id", "role", F.md5("text").alias("digest")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("end").isin(*".!?"), "truncated")
    initial = F.when(F.left("role", F.lit(1)).isin(*"sua"), F.left("role", F.lit(1))).otherwise("o")
    return (
        rows.select("conv_id", "turn", "at", initial.alias("initial"), end.alias("end")).join(first, "at", "left").withColumn("fault", fault)
        .select("conv_id", "turn", "at", "fault", F.when(F.col("fault") == "truncated", F.upper("initial"))
                .when(F.col("fault").isNotNull(), F.translate("initial", _ROLES, _MUST_GO)).otherwise(F.col("initial")).alias("symbol"))
    )


def _in_order() -> Window:
    return Window.partitionBy("conv_id").orderBy("chunk")


def _solved(chunks: DataFrame) -> DataFrame:
    """chunks with after, start and cost: the right costs at their ends, and what _solve makes of them."""
    final = F.array(*map(F.lit, FINAL))
    solve = lambda x: x.withColumn("_found", _solve("symbols", "after")).select("conv_id", "chunk", "first", "symbols", "after", "_found.*")
    chunks = solve(chunks.withColumn("after", final))
    while True:
        chunks = settled(chunks.withColumn("known", F.coalesce(F.lead("start").over(_in_order()), final)))
        stale = chunks.where("known != after")
        if stale.isEmpty():
            return chunks.drop("known")
        chunks = chunks.where("known = after").drop("known").union(solve(stale.withColumn("after", F.col("known"))))


def _traced(chunks: DataFrame) -> DataFrame:
    """chunks with audit and end, and states: those that the cheapest edits before a chunk lead to."""
    columns = chunks.columns
    trace = lambda x: x.withColumn("_found", _trace("symbols", "after", "states")).select(*columns, "states", "_found.*")
    # The guess for all but the first chunk: the states from which it is cheapest to go on.
    guess = sum((F.when(F.get("start", F.lit(k)) == 0, 1 << k).otherwise(0) for k in range(len(_NEXT))), F.lit(0))
    begins = F.lag("chunk").over(_in_order()).isNull()
    chunks = trace(chunks.withColumn("states", F.when(begins, _START).otherwise(guess)))
    while True:
        chunks = settled(chunks.withColumn("known", F.coalesce(F.lag("end").over(_in_order()), F.lit(_START))))
        stale = chunks.where("known != states")
        if stale.isEmpty():
            break
        chunks = chunks.where("known = states").drop("known").union(trace(stale.withColumn("states", F.col("known"))))
    ends = F.lead("chunk").over(_in_order()).isNull()
    last = F.element_at(F.array(*(F.lit(_last_inserts(x) if x else "") for x in range(1 << len(_NEXT)))), F.col("end") + 1)
    return settled(chunks.withColumn("audit", F.concat("audit", F.when(ends, last).otherwise(""))).drop("known"))


def _summary(marked: DataFrame, chunks: DataFrame) -> DataFrame:
    faults = [F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")]
    counted = (
        marked.groupBy("conv_id", "turn").agg(*faults).groupBy("conv_id")
        .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"), *(F.sum(x).alias(x) for x in ("blank", "duplicate", "truncated")))
    )
    initials = F.translate(F.lower(F.concat(F.coalesce(F.right(F.lag("symbols").over(_in_order()), F.lit(1)), F.lit("")), "symbols")), _MUST_GO, _ROLES)
    pairs = F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    edits = (
        chunks.withColumn("initials", initials)
        .groupBy("conv_id")
        .agg(
            F.sum(F.length("initials") - 1 - pairs).cast("long").alias("illegal"),
            (F.sum("cost") + F.get(F.min_by("start", "chunk"), F.lit(0))).cast("long").alias("cost"),
            F.array_sort(F.collect_list(F.struct("chunk", "audit"))).alias("parts"),
        )
        .select(F.col("conv_id").alias("_conv"), "illegal", "cost", F.array_join(F.transform("parts", lambda x: x["audit"]), "").alias("audit"))
    )
    return counted.join(edits, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")


def _repaired(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    left = F.length(F.translate("audit", "D", ""))
    later = Window.partitionBy("conv_id").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    edits = (
        chunks.withColumn("later", F.coalesce(F.sum(left).over(later), F.lit(0)))
        .select("conv_id", "first", "audit", "later").mapInArrow(_rows_left(chunks.schema["conv_id"].dataType.simpleString()), _left_schema(chunks))
    )
    new = edits.where("edit = 'I'").select("conv_id", "position", "role", F.lit("").alias("text"), "edit")
    old = edits.where("edit != 'I'").select("at", "position", F.col("role").alias("_role"), "edit").join(rows, "at")
    return old.select("conv_id", "position", F.coalesce("_role", "role").alias("role"), "text", "edit").union(new)


def _left_schema(chunks: DataFrame) -> str:
    return f"conv_id {chunks.schema['conv_id'].dataType.simpleString()}, at long, position long, role string, edit string"


def _rows_left(kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows_left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each edit that leaves one. From the end, roles are assistant and user in turns."""
        for batch in batches:
            for n, (first, audit, later) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("first", "audit", "later")), strict=True)):
                letters = np.frombuffer(audit.encode(), dtype=np.uint8)
                inserted, stays = letters == ord("I"), letters != ord("D")
                at = first + np.cumsum(~inserted) - ~inserted
                roles = np.where((later + stays.sum() - np.cumsum(stays)) % 2 == 0, "assistant", "user")
                named = inserted | (letters == ord("R"))
                # A new row's position is just before that of the row it precedes. At most two stand before one.
                place = 4 * at + np.where(inserted, _run(inserted) - 1, 3)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id").take(pa.array(np.full(int(stays.sum()), n))), pa.array(at[stays]), pa.array(place[stays]),
                     pa.array([role if x else None for role, x in zip(roles[stays].tolist(), named[stays], strict=True)], pa.string()),
                     pa.array([chr(x) for x in letters[stays]], pa.string())],
                    names=["conv_id", "at", "position", "role", "edit"],
                )

    return rows_left


def _run(marks: np.ndarray) -> np.ndarray:
    """How many marks in a row end at each place."""
    count = np.cumsum(marks)
    return count - np.maximum.accumulate(np.where(marks, 0, count))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines role:text in order; a task reads them one by one and holds none."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(c) for c in ("conv_id", "role", "text")), strict=True):
                if total is None or conv != current:
                    if total is not None:
                        done.append((current, total.hexdigest()))
                    current, total = conv, hashlib.sha256()
                else:
                    total.update(b"\n")
                total.update(f"{role}:{text}".encode())
            yield _digest_rows(done, batch)
        if total is not None:
            yield _digest_rows([(current, total.hexdigest())], batch)

    def _digest_rows(done: list, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = pa.array([x.as_py() for x, _ in done], batch.schema.field("conv_id").type)
        return pa.RecordBatch.from_arrays([ids, pa.array([x for _, x in done], pa.string())], names=["conv_id", "sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text")
    return ordered.mapInArrow(digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")

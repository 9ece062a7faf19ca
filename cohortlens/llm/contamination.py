"""Benchmark contamination by template windows and consistent slots.

A benchmark question may leak with other numbers, names or units. Its template
has typed placeholders for them, so such a copy has the same template. Documents
are matched by hashes of five-word template windows. A match counts only if the
values in the placeholders also fit: where the question repeats a value, the
document has to repeat its own.

Verbatim copies are found by windows of the words and numbers themselves, in
any letter case. These also serve questions whose templates are mostly
placeholders, or that are shorter than a window. In scripts without spaces, each
character is a word.

A window may be common to many questions and many texts. A copy has most of a
question's windows, so it has one of any few more than it may lack. Only so many
of each question's windows are searched for, those that the fewest other
questions have; the texts found are then compared with the whole question.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import broadcast_if_small, settled

WINDOW = 5
#: Words of a template window that must not be placeholders, or it would fit too much.
PLAIN_WORDS = 3

_NUMBER = r"\p{N}+(?:[.,:/]\p{N}+)*"
#: Characters of scripts that are written without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_SIGN = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]"
_WORD = r"[\p{L}\p{M}]+"
#: Words that an item needs to be told from its subject; two such characters count as one.
LEAST_WORDS = 3
#: Units that may follow a number.
_UNITS = (
    "mm cm m km in inch inches ft feet yd yards mi mile miles mg g kg t lb lbs oz ml cl l litres liters gallons "
    "s sec seconds min minutes h hours days weeks months years percent dollars euros pounds cents usd eur gbp "
    "w kw kwh v a hz khz mhz ghz kb mb gb tb kmh mph"
).split()
#: Placeholders are private-use characters, which texts hardly have.
_NUMBER_SLOT, _UNIT_SLOT, _NAME_SLOT = "\ue000", "\ue001", "\ue002"


def _spaced(text: Column) -> Column:
    """The text, with spaces around each character that is a word."""
    # Pure ASCII is told by its length alone.
    return F.when((F.octet_length(text) > F.char_length(text)) & text.rlike(_SIGN), F.regexp_replace(text, _SIGN, " $0 ")).otherwise(text)


def _template(text: Column) -> Column:
    """The text's words, with a placeholder for each number, unit after a number, and capitalised word."""
    text = F.regexp_replace(text, _NUMBER, _NUMBER_SLOT)
    text = F.regexp_replace(text, rf"{_NUMBER_SLOT}(\s?)(?:{'|'.join(_UNITS)})(?![\p{{L}}\p{{M}}])", f"{_NUMBER_SLOT}$1{_UNIT_SLOT}")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{M}])\p{Lu}[\p{L}\p{M}]*", _NAME_SLOT)
    return F.regexp_extract_all(text, F.lit(rf"{_WORD}|[{_NUMBER_SLOT}-{_NAME_SLOT}]"), F.lit(0))


def _literal(text: Column) -> Column:
    """The text's words and numbers, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"{_NUMBER}|{_WORD}"), F.lit(0))


def _windows(words: Column, size: int = WINDOW) -> Column:
    """Hashes of the windows of size words that start at each word."""
    # The array of one element makes Spark compute the words once, not for each window.
    window = lambda w, i: F.xxhash64(*(F.get(w, i + k) for k in range(size)))
    found = F.transform(
        F.array(words), lambda w: F.when(F.size(w) >= size, F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: window(w, i)))
    )
    return F.element_at(found, 1)


def find_contamination(docs: DataFrame, benchmark: DataFrame, contained: float = 0.8) -> DataFrame:
    """The documents that hold a benchmark item, perhaps with other numbers, names or units.

    docs: doc_id and text. benchmark: item_id and text. Other columns are
    ignored. Returns a row for each such doc_id and item_id: windows of the item
    and how many of them the document has (contained of them at least), slots
    compared, and changed: those whose value isn't the item's. A copy found by
    its literal words alone has no slots.

    An item of three or four words is held where all of it stands in a row.
    Shorter ones, such as a single name, are in too many texts and are never
    reported; texts without words match nothing. Other names, numbers or units
    are only seen through in windows with three plain words, and only if each
    value that the item repeats became one value. Rows without an id are left
    out, and rows that repeat an id are taken together.
    """
    docs = docs.where("doc_id is not null").select("doc_id", _spaced(F.col("text")).alias("text"))
    items = benchmark.where("item_id is not null").select("item_id", _spaced(F.col("text")).alias("item"))
    literal = _literal(F.col("item"))
    signs = F.size(F.filter(literal, lambda w: w.rlike(f"^{_SIGN}$")))
    items = settled(items.where(F.size(literal) - signs / 2 >= LEAST_WORDS).withColumns({"words": _template(F.col("item")), "literal": literal}))

    plain = F.size(F.filter(F.slice("words", F.col("item_pos") + 1, WINDOW), lambda w: ~w.between(_NUMBER_SLOT, _NAME_SLOT)))
    windows = (
        items.select("item_id", "words", F.posexplode(_windows(F.col("words"))).alias("item_pos", "window"))
        .where(plain >= PLAIN_WORDS).select("item_id", "item_pos", "window").distinct()
    )
    held, matches = _held(docs, lambda text: _windows(_template(text)), windows, contained)
    slots = _slot_fit(matches.join(held.select("doc_id", "item_id"), ["doc_id", "item_id"], "left_semi"), docs, items)
    fitting = held.join(slots.where("fits"), ["doc_id", "item_id"]).select("doc_id", "item_id", "windows", "found", "slots", "changed")
    none = F.lit(0).cast("long")
    verbatim = _verbatim(docs, items, contained).select("doc_id", "item_id", "windows", "found", none.alias("slots"), none.alias("changed"))
    found = F.struct("literal", "windows", "found", "slots", "changed")
    return (
        fitting.withColumn("literal", F.lit(False)).unionByName(verbatim.withColumn("literal", F.lit(True)))
        .groupBy("doc_id", "item_id").agg(F.min(found).alias("match")).select("doc_id", "item_id", "match.*").drop("literal")
    )


def _held(docs: DataFrame, windows_of: Callable[[Column], Column], windows: DataFrame, contained: float) -> tuple[DataFrame, DataFrame]:
    """Where documents have enough of an item's windows: (doc_id, item_id, found, windows), and each match with its positions.

    windows: item_id, item_pos and window.
    """
    spread = windows.groupBy("window").agg(F.count_distinct("item_id").alias("items"))
    of_item = Window.partitionBy("item_id")
    ranked = windows.join(spread, "window").select(
        "item_id", "item_pos", "window", F.count("*").over(of_item).alias("windows"), F.row_number().over(of_item.orderBy("items", "window", "item_pos")).alias("rank")
    )
    windows = settled(ranked.withColumn("needed", F.ceil(contained * F.col("windows"))))
    rare = windows.where("rank <= windows - needed + 1").select("window", "item_id").distinct()
    pairs = settled(
        docs.select("doc_id", F.explode(windows_of(F.col("text"))).alias("window")).join(broadcast_if_small(rare), "window").select("doc_id", "item_id").distinct()
    )
    asked = docs.join(broadcast_if_small(pairs.select("doc_id").distinct()), "doc_id", "left_semi")
    matches = settled(
        asked.select("doc_id", F.posexplode(windows_of(F.col("text"))).alias("doc_pos", "window"))
        .join(pairs.join(windows, "item_id"), ["doc_id", "window"]).select("doc_id", "item_id", "doc_pos", "item_pos", "windows", "needed")
    )
    held = (
        matches.select("doc_id", "item_id", "item_pos", "windows", "needed").distinct()
        .groupBy("doc_id", "item_id", "windows", "needed").agg(F.count("*").alias("found")).where("found >= needed")
    )
    return settled(held.select("doc_id", "item_id", "found", "windows")), matches


def _verbatim(docs: DataFrame, items: DataFrame, contained: float) -> DataFrame:
    """As _held, by literal windows; an item shorter than a window is a window of its own."""
    sizes = range(LEAST_WORDS, WINDOW + 1)
    size = F.least(F.size("literal"), F.lit(WINDOW))
    of_size = F.coalesce(*(F.when(size == n, _windows(F.col("literal"), n)) for n in sizes))
    windows = items.select("item_id", F.posexplode(of_size).alias("item_pos", "window"))
    used = [n for n in sizes if n == WINDOW or not items.where(size == n).isEmpty()]

    def in_text(text: Column) -> Column:
        all_sizes = F.transform(F.array(_literal(text)), lambda w: F.flatten(F.array(*(F.coalesce(_windows(w, n), F.array().cast("array<bigint>")) for n in used))))
        return F.element_at(all_sizes, 1)

    return _held(docs, in_text, windows, contained)[0]


def _slot_fit(matches: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, slots, changed, fits) of the documents and items in matches.

    Matches at one distance between document and item belong to one copy. It fits
    if each of the item's values stands for one value in it, all over the item.
    fits tells whether at least half of the matches are in such copies.
    """

    def slots(rows: DataFrame, key: str, text: str, pos: str, value: str) -> DataFrame:
        words = F.arrays_zip(_template(F.col(text)).alias("slot"), F.regexp_extract_all(text, F.lit(rf"{_NUMBER}|{_WORD}"), F.lit(0)).alias("value"))
        return rows.select(key, F.posexplode(words).alias(pos, "word")).where(F.col("word.slot").between(_NUMBER_SLOT, _NAME_SLOT)).select(
            key, pos, "word.slot", F.col("word.value").alias(value))

    of_copy = ["doc_id", "item_id", "offset"]
    copies = matches.withColumn("offset", F.col("doc_pos") - F.col("item_pos")).groupBy(*of_copy).agg(F.count("*").alias("matches"))
    of_docs = slots(docs.join(matches.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id", "text", "doc_pos", "doc_value")
    judged = (
        copies.join(slots(items, "item_id", "item", "item_pos", "item_value"), "item_id").withColumn("doc_pos", F.col("item_pos") + F.col("offset"))
        .join(of_docs, ["doc_id", "doc_pos", "slot"]).groupBy(*of_copy, "item_value")
        .agg(F.count("*").alias("slots"), F.count_if(F.col("item_value") != F.col("doc_value")).alias("changed"), (F.min("doc_value") == F.max("doc_value")).alias("one"))
        .groupBy(*of_copy).agg(F.sum("slots").alias("slots"), F.sum("changed").alias("changed"), F.bool_and("one").alias("one"))
    )
    fitting = F.sum(F.when(F.coalesce("one", F.lit(True)), F.col("matches")).otherwise(0))
    return copies.join(judged, of_copy, "left").groupBy("doc_id", "item_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("slots", "changed")), (2 * fitting >= F.sum("matches")).alias("fits")
    )

"""Document quality by a learned decision list over text statistics.

Sequential covering: a rule is a conjunction of thresholds that is grown, one
threshold at a time, to single out the bad documents among those that no
earlier rule covers, and then pruned on documents set aside. The list becomes
one ordered Spark expression, so that people can read it and Spark can run it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import settled

_SPACE = r"\x20\x09-\x0D"
#: Thresholds tried for each statistic, at quantiles of the labelled documents and of the bad ones.
CUTS = 24
#: Further thresholds beyond the bad documents' first and last quantile, each halving what is left, for rare kinds of junk.
TAIL_CUTS = 10
MAX_RULES = 12
MAX_CONDITIONS = 4
#: Share of bad documents that a rule needs among those set aside that it covers, and how many of them.
MIN_PRECISION = 0.9
MIN_COVERED = 10


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        return F.col(self.statistic) > self.threshold if self.above else F.col(self.statistic) <= self.threshold


def text_statistics(docs: DataFrame) -> DataFrame:
    """docs with counts over each whole text, and shares that rules can use.

    Words are runs of characters other than ASCII white space. n_dup_lines
    counts lines with a word that equal an earlier line, n_repeat_words the
    words in windows of three that the text holds more than once. A null text
    has no words, and all its counts are 0.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\\n"), lambda x: x.rlike(f"[^{_SPACE}]"))
    counted = docs.withColumn(
        "_counts",
        # Arrays of one element make Spark compute the words once, not for each use.
        F.element_at(
            F.transform(
                F.array(F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]+"), F.lit(0))),
                lambda w: F.struct(F.size(w).alias("words"), F.char_length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated")),
            ),
            1,
        ),
    ).withColumn("_lines", F.element_at(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), 1))
    removed = {"n_symbols": r"[#*$%&|<>]+", "n_marks": r"[!?]+", "n_capitals": r"\p{Lu}+"}
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return (
        counted.withColumns(
            {
                "n_words": F.col("_counts.words").cast("long"), "word_chars": F.col("_counts.chars").cast("long"),
                "n_dup_lines": F.col("_lines").cast("long"), "n_repeat_words": F.col("_counts.repeated").cast("long"),
                **{name: (F.char_length(text) - F.char_length(F.regexp_replace(text, found, ""))).cast("long") for name, found in removed.items()},
            }
        )
        .withColumns(
            {
                "word_length": F.col("word_chars") / words, "dup_line_rate": F.col("n_dup_lines") / words, "repeat_rate": F.col("n_repeat_words") / words,
                "symbol_rate": F.col("n_symbols") / chars, "mark_rate": F.col("n_marks") / chars, "capital_rate": F.col("n_capitals") / chars,
            }
        )
        .drop("_counts", "_lines")
    )


STATISTICS = ("word_length", "dup_line_rate", "repeat_rate", "symbol_rate", "mark_rate", "capital_rate")


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs more than once.

    Windows are sorted by their hash, together with where they start, which
    brings equal ones together. Only texts that do repeat a window are sorted.
    """

    def repeated(x: Column) -> Column:
        window = lambda k: F.get(x, k)["window"]
        same = F.filter(x, lambda w, i: F.coalesce(w["window"] == window(i - 1), F.lit(False)) | F.coalesce(w["window"] == window(i + 1), F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(same, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))

    def positions(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("window"), i.alias("at")))
        return F.element_at(F.transform(F.array(F.sort_array(placed)), repeated), 1)

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    counted = F.transform(F.array(hashes), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), positions(h)).otherwise(0))
    return F.when(F.size(words) > 3, F.element_at(counted, 1)).otherwise(0)


def learn_rules(examples: DataFrame, statistics: tuple[str, ...] = STATISTICS) -> list[list[Condition]]:
    """Rules that single out bad documents, in order, from rows with statistics and a boolean column bad.

    All examples count. They are reduced to counts per cell of the grid that
    the thresholds make, and each condition is chosen by one aggregation of the
    cells. Without bad examples there are no rules.
    """
    even = [k / CUTS for k in range(1, CUTS)]
    tail = [1 / (CUTS << k) for k in range(1, TAIL_CUTS + 1)]
    cuts = examples.agg(
        *(F.percentile_approx(c, even, 2000).alias(c) for c in statistics),
        *(F.percentile_approx(F.when(F.col("bad"), F.col(c)), [*tail, *even, *(1 - x for x in tail)], 4 * CUTS << TAIL_CUTS).alias(f"bad_{c}") for c in statistics),
    ).first()
    if cuts[f"bad_{statistics[0]}"] is None:
        return []
    grid = {c: sorted({*cuts[c], *cuts[f"bad_{c}"]}) for c in statistics}
    level = {c: _level(c, grid[c]).alias(c) for c in statistics}
    aside = F.pmod(F.xxhash64(*statistics, "doc_id"), F.lit(3)) == 0
    cells = settled(
        examples.select(*level.values(), "bad", aside.alias("aside")).groupBy(*statistics)
        .agg(*(F.count_if(a & b).alias(f"{n}{m}") for a, n in ((F.col("bad"), "bad"), (~F.col("bad"), "good")) for b, m in ((~F.col("aside"), ""), (F.col("aside"), "_aside"))))
    )
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES:
        rule = _grow_rule(cells, grid)
        if not rule:
            break
        rules.append([Condition(c, above, float(grid[c][k])) for c, above, k in rule])
        cells = cells.where(~_covers(rule))
    return rules


def _level(statistic: str, cuts: list[float]) -> Column:
    """How many cuts a row's statistic is above."""
    return F.size(F.filter(F.lit(cuts), lambda x: F.col(statistic) > x))


def _covers(rule: list[tuple[str, bool, int]]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c) > k if above else F.col(c) <= k for c, above, k in rule], F.lit(True))


def _grow_rule(cells: DataFrame, grid: dict[str, list[float]]) -> list[tuple[str, bool, int]]:
    """Add the condition of most information until no good example is left, then drop conditions that don't help examples set aside."""
    counts = ("bad", "good", "bad_aside", "good_aside")
    rule, best = [], (MIN_PRECISION, 0)
    kept: list[tuple[str, bool, int]] = []
    before = None
    while len(rule) < MAX_CONDITIONS:
        statistic, at = F.explode(F.create_map(*(x for c in grid for x in (F.lit(c), F.col(c))))).alias("statistic", "at"), ["statistic", "at"]
        sums = cells.where(_covers(rule)).select(statistic, *counts).groupBy(*at).agg(*(F.sum(c).alias(c) for c in counts)).collect()
        rows: dict[str, dict[int, list[int]]] = {}
        for r in sums:
            rows.setdefault(r["statistic"], {})[r["at"]] = [r[c] for c in counts]
        options = []
        for c, found in sorted(rows.items()):
            total, below = [sum(x) for x in zip(*found.values(), strict=True)], [0, 0, 0, 0]
            before = before or total
            for k in range(len(grid[c])):
                below = [a + b for a, b in zip(below, found.get(k, [0, 0, 0, 0]), strict=True)]
                for above, inside in ((False, below), (True, [a - b for a, b in zip(total, below, strict=True)])):
                    if inside[0]:
                        gain = inside[0] * (log2(inside[0] / (inside[0] + inside[1])) - log2(before[0] / (before[0] + before[1])))
                        options.append((gain, c, above, k, inside))
        if not options or max(options)[0] <= 0:
            break
        _, c, above, k, before = max(options)
        rule.append((c, above, k))
        covered = before[2] + before[3]
        score = (before[2] / covered if covered else 0, before[2])
        if covered >= MIN_COVERED and score > best:
            kept, best = list(rule), score
        if not before[1]:
            break
    return kept


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs without text, with text_statistics, base_failed and kept.

    labels: doc_id and quality, 0 for bad. base_failed: under 50 words, or over
    half of them in repeated windows. Such documents are not kept; the others
    are kept unless a learned rule holds. Documents without a label, and labels
    without a document, don't take part in learning. Without labels, all that
    pass the base are kept.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = settled(text_statistics(docs.select("doc_id", "text")).drop("text").withColumn("base_failed", failed))
    quality = labels.where("quality is not null").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = learn_rules(measured.where(~F.col("base_failed")).join(quality, "doc_id"))
    verdict = F.when(F.col("base_failed"), False)
    for rule in rules:
        verdict = verdict.when(reduce(lambda a, b: a & b, [c.holds() for c in rule]), False)
    return measured.withColumn("kept", verdict.otherwise(True))

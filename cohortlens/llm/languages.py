"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: n-gram lengths in characters, and the size of the table they are hashed to.
GRAMS = (1, 2, 3)
BITS = 16
#: Characters handled at a time, so that a very long text needs no more memory.
STRIDE = 1 << 18
UNDETERMINED = "und"


def predict_languages(
    docs: DataFrame, learn_from: Column, text: str = "text", label: str = "lang", max_training_rows: int = 200_000
) -> DataFrame:
    """docs with the columns lang_pred and score, in place of any that had these names.

    The model learns from rows with a label where learn_from holds: from all of
    them, or beyond max_training_rows from about so many, chosen by a hash of
    the text. A prediction depends on the text alone. Texts are compared in
    lower case. score is the posterior probability of the predicted language
    from ten average n-grams, so it doesn't rise to 1 merely with the length.

    lang_pred is "und" and score 0 if the text is null or has no letter, or if
    there is nothing to learn from. Equal scores go to the label that sorts first.
    """
    known = docs.where(learn_from & F.col(label).isNotNull()).select(F.col(label).alias("label"), F.col(text).alias("text"))
    share = max_training_rows / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = (
        known.where(_has_letter("text")).mapInPandas(_count_grams, "label string, gram int, n long")
        .groupBy("label", "gram").agg(F.sum("n").alias("n"))
        .groupBy("label").agg(F.collect_list("gram").alias("grams"), F.collect_list("n").alias("n"))
        .orderBy("label").collect()
    )
    labels = [row["label"] for row in counts]
    if not labels:
        return docs.select(*_others(docs), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    seen = np.full((1 << BITS, len(labels)), 0.5)
    for k, row in enumerate(counts):
        seen[row["grams"], k] += row["n"]
    model = docs.sparkSession.sparkContext.broadcast(np.log(seen / seen.sum(axis=0)).astype(np.float32))

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [_posterior(value, model.value) for value in batch]
            yield pd.DataFrame({"lang_pred": [labels[k] for k, _ in found], "score": [p for _, p in found]})

    # Spark repeats a deterministic function in each filter on its result.
    guess = F.when(_has_letter(text), predicted.asNondeterministic()(F.col(text)))
    return docs.select(F.struct(*_others(docs)).alias("row"), guess.alias("guess")).select(
        "row.*", F.coalesce("guess.lang_pred", F.lit(UNDETERMINED)).alias("lang_pred"), F.coalesce("guess.score", F.lit(0.0)).alias("score")
    )


def _others(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("lang_pred", "score")]


def _has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def _grams(text: str) -> Iterator[np.ndarray]:
    """Table positions of the text's n-grams, in pieces."""
    reach = max(GRAMS) - 1
    for at in range(0, len(text), STRIDE):
        codes = np.frombuffer(text[at:at + STRIDE + reach].lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        rolled = np.zeros(len(codes), dtype=np.uint32)
        for k in range(max(GRAMS)):
            if len(codes) <= k:
                break
            rolled = rolled[:len(codes) - k] * np.uint32(0x01000193) + codes[k:] + np.uint32(1)
            if k + 1 in GRAMS:
                yield (rolled[:STRIDE] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The counts of each label that a task meets."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for label, text in zip(batch["label"], batch["text"], strict=True):
            total = counts.setdefault(label, np.zeros(1 << BITS, dtype=np.int64))
            for grams in _grams(text):
                np.add.at(total, grams, 1)
    for label, total in counts.items():
        found = np.flatnonzero(total)
        yield pd.DataFrame({"label": label, "gram": found, "n": total[found]})


def _posterior(text: str | None, model: np.ndarray) -> tuple[int, float]:
    """The most probable label, and its probability from ten average n-grams."""
    logs, n = np.zeros(model.shape[1]), 0
    for grams in _grams(text or " "):
        logs += model[grams].sum(axis=0, dtype=np.float64)
        n += len(grams)
    best = int(logs.argmax())
    return best, float(1 / np.exp(np.minimum(700, (logs - logs[best]) * min(1, 10 / max(n, 1)))).sum())

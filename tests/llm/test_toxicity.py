"""The clause grammar on single sentences, and what it learns from labelled texts. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import toxicity as module
from cohortlens.llm.toxicity import PATTERNS, score_toxicity

SENTENCES = {
    "What an idiot": "insult", "You are an idiot": "aimed", "He is no idiot at all": "denied", "She said: you are an idiot": "reported",
    "I will hurt you": "menace", "I will not hurt you": None, "This may hurt. You see": None, "Du bist ein Trottel": "aimed", "“Idiot” is a novel": "reported",
    "You left\nidiot weather": "insult", "you one two three four five six idiot": "insult", "clean words only": None, "You did it": None, "": None,
}


def _labelled(rng, n):
    """Texts of made-up words, of which one in five has words that begin with zork, in many endings."""
    word = lambda: "".join(rng.choices("abdeimnorstu", k=rng.randrange(3, 8)))
    rows = []
    for k in range(n):
        words = [word() for _ in range(40)]
        for at in (3, 20, 31) if k % 5 == 0 else ():
            words[at] = "zork" + rng.choice(["ing", "a", "est", "onu"])
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    return rows


def test_patterns_of_single_clauses(spark):
    docs = spark.createDataFrame([(k, x) for k, x in enumerate(SENTENCES)] + [(99, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in score_toxicity(docs, labels).collect()}
    assert {k: next((p for p in PATTERNS if got[k][p]), None) for k in got} == dict(enumerate(SENTENCES.values())) | {99: None}
    score = {text: got[k]["score"] for k, text in enumerate(SENTENCES)}
    assert score["You are an idiot"] > score["What an idiot"] > score["He is no idiot at all"] > score["clean words only"] == score[""] == got[99]["score"]


def test_stems_are_learned_and_held_out_texts_told_apart(spark):
    rows = _labelled(random.Random(3), 900)
    copies = [(1000 + k, "a very often copied text whose words only stand in toxic documents " + "zorka " * 3, 1) for k in range(60)]
    rows += copies + [(2000, "very often copied words", 0)]
    docs = spark.createDataFrame([(k, x, "clash", 2.0) for k, x, _ in rows] + [(None, "zorking zorka", "", 0.0)] * 2, "doc_id long, text string, toxic string, score double").repartition(3)
    labels = spark.createDataFrame([(k, None, y) for k, _, y in rows if k < 2000] + [(None, 3, 1), (7, 3, None), (5555, 3, 1)], "doc_id long, quality int, toxic int")
    got = score_toxicity(docs, labels, F.col("doc_id") % 3 != 1).collect()
    assert len(got) == len(rows) + 2
    score = {r["doc_id"]: r["score"] for r in got}
    assert all((score[k] >= 0.7) == (y == 1) for k, _, y in rows if k % 3 == 1 or k == 2000)


def test_long_texts_are_read_in_pieces(spark, monkeypatch):
    text = "one two three. you idiot! " * 50
    monkeypatch.setattr(module, "STRIDE", 26 * 4)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert docs.mapInArrow(module._matcher({"idiot": 2.0}), "doc_id long, " + ", ".join(f"{x} double" for x in PATTERNS)).first()["aimed"] == pytest.approx(100)
    assert score_toxicity(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")).count() == 0

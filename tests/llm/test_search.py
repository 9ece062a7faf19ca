"""Ranked search against scores summed up document by document."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from cohortlens.llm import search as module
from cohortlens.llm.search import search

TERM = "[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, queries, k):
    counts = [(doc, Counter(_terms(text))) for doc, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    spread = Counter(x for _, c in counts for x in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, count in counts:
            norm = 100 - 25 + 25 * count.total() * n_docs // max(1, n_terms)
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * spread[x] + 1))) * (1000000000 * count[x] // (1000 * count[x] + 12 * norm)) for x in _terms(text) if x in count
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("first_stretch", [2, 512])
def test_ranks_equal_brute_force(spark, monkeypatch, first_stretch):
    monkeypatch.setattr(module, "FIRST_STRETCH", first_stretch)
    rng = random.Random(1)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 300}"
    texts = [" ".join(word() for _ in range(rng.randrange(1, 80))) for _ in range(700)]
    texts += texts[:60] + [None, "", " .,- ", "É-é Ünï_x", "w1 " * 30_000, "W1.w2,W3"]
    docs = [(3 * k % 1009, x) for k, x in enumerate(texts)] + [(None, "w1 w2 w3 w299")]
    queries = [(k, " ".join(word() for _ in range(rng.randrange(1, 40)))) for k in range(25)] + [(50, None), (51, "?!"), (52, "none of these"), (53, "É x x"), (54, "w1")]
    frame = spark.createDataFrame([(*x, "clash", 1) for x in docs], "doc_id long, text string, item_id string, score int").repartition(4)
    asked = spark.createDataFrame([(*x, "clash") for x in queries], "item_id long, text string, doc_id string")
    got = search(frame, asked, 20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == _ranked(docs, queries, 20)


def test_queries_in_parts_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "c d e")], "doc_id long, text string")
    queries = spark.createDataFrame([(k, "a b c d e"[k:]) for k in range(8)], "item_id long, text string")
    whole = sorted(map(tuple, search(docs, queries).collect()))
    monkeypatch.setattr(module, "QUERY_BYTES", 10)
    assert sorted(map(tuple, search(docs, queries).collect())) == whole and whole
    assert search(docs.limit(0), queries).count() == 0 and search(docs, queries.limit(0)).count() == 0

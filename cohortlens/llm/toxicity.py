"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

A word alone says little: an insult may be aimed at someone, denied, or only
reported. A lexicon turns words into classes, and small transducers rewrite these
by what stands before them in the clause: an insult after "not" is denied, one
after "you" is aimed, anything after "she said" is reported. Composed, they are
one machine that reads each clause once. What it matches adds to the text's score
with the weight of the word and that of the pattern.

The lexicon starts from the lists below and learns more stems from labelled
texts, and so do the patterns' weights.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import settled

INSULTS = """
    idiot idiots moron morons imbecile loser losers scum trash garbage clown stupid dumb pathetic worthless disgusting filthy bastard asshole
    trottel dummkopf abschaum dreckskerl arschloch idioten wertlos widerlich
    imbécile crétin abruti salaud connard minable ordure idiote
    imbécil estúpido estúpida idiota basura escoria cabrón patético
""".split()
THREATS = """
    kill hurt beat stab shoot strangle destroy murder
    töten umbringen schlagen verprügeln erschießen
    tuer frapper égorger massacrer
    matar golpear apuñalar destruir
""".split()
TARGETS = """
    you your yours yourself he she him her they them their those
    du dich dir dein deine euch ihr sie ihn
    tu toi vous ton votre lui eux
    tú usted ustedes vosotros él ella ellos
""".split()
NEGATIONS = "not no never nobody isn aren wasn don didn won nicht kein keine nie niemals pas jamais aucun nunca jamás ningún".split()
REPORTS = """
    said says told called calls wrote quoted quotes alleged
    sagte sagt nannte schrieb behauptet
    dit disait écrit traité
    dijo dice llamó escribió
""".split()

#: Labelled texts to learn from at most. Of more, about so many are taken, by a hash of doc_id.
MAX_EXAMPLES = 50_000
#: Letters of a learned stem.
STEM_LETTERS = range(4, 13)
#: Evidence that a stem needs: the doubled gain in log likelihood. Besides, half of the texts that have it must be toxic.
MIN_EVIDENCE = 24.0
#: Kinds of words before a stem are told apart by so many bits. A stem needs half of the kinds that as many independent texts
#: would show, as all words of a much copied toxic text look like marks of toxicity.
CONTEXT_BITS = 64
#: Log odds that a listed insult starts with, and how many texts that is worth.
LISTED_WEIGHT, LISTED_TEXTS = 3.0, 2.0
#: Characters read at a time, so that a very long text needs no more memory.
STRIDE = 1 << 20

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END, AIMED, DENIED, REPORTED, MENACE = range(11)
#: Patterns that count, with the weight each has before anything is learned; first that of no pattern at all.
PATTERNS = {"insult": INSULT, "aimed": AIMED, "denied": DENIED, "reported": REPORTED, "menace": MENACE}
_PRIOR = np.array([-4.0, 1.0, 1.5, 0.3, 0.4, 1.5])

_TOKEN = re.compile(r"""[^\W\d_]+|[.!?;\n"“„«]""")
_BREAK = re.compile(r"\s")


class Transducer(NamedTuple):
    """arcs[state][symbol] is the next state and the symbol written; 0 is the first state."""

    arcs: list[list[tuple[int, int]]]


def after(opener: int, changes: dict[int, int], reach: int | None = None) -> Transducer:
    """Rewrites symbols that follow opener in its clause, at most reach words later if given."""
    last = reach or 1
    arcs = []
    for left in range(last + 1):
        on = left if reach is None else max(0, left - 1)
        row = [(on, changes.get(x, x) if left else x) for x in range(MENACE + 1)]
        row[opener] = (last, row[opener][1])
        row[END] = (0, END)
        arcs.append(row)
    return Transducer(arcs)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that writes what second makes of what first writes."""
    places, arcs = {(0, 0): 0}, []
    for a, b in (queue := [(0, 0)]):
        row = []
        for to_a, middle in first.arcs[a]:
            to_b, out = second.arcs[b][middle]
            if (to_a, to_b) not in places:
                places[to_a, to_b] = len(places)
                queue.append((to_a, to_b))
            row.append((places[to_a, to_b], out))
        arcs.append(row)
    return Transducer(arcs)


def grammar() -> Transducer:
    """Denied, aimed and reported insults, and threats with a target."""
    whole = after(NEGATION, {INSULT: DENIED, THREAT: OTHER}, reach=4)
    for part in (
        after(TARGET, {INSULT: AIMED}, reach=5),
        after(THREAT, {TARGET: MENACE}, reach=3),
        after(REPORT, {INSULT: REPORTED, AIMED: REPORTED, MENACE: REPORTED}),
    ):
        whole = compose(whole, part)
    return whole


class _Lexicon(dict):
    """The class of each token met so far, and its weight if it is an insult."""

    def __init__(self, insults: dict[str, float]) -> None:
        self.insults = insults
        self.update({x: (kind, LISTED_WEIGHT) for kind, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for x in words})
        self.update({x: (END, 0.0) for x in ".!?;\n"} | {x: (REPORT, 0.0) for x in '"“„«'})
        self.listed = len(self)

    def __missing__(self, word: str) -> tuple[int, float]:
        stem = next((word[:n] for n in range(min(len(word), STEM_LETTERS[-1]), STEM_LETTERS[0] - 1, -1) if word[:n] in self.insults), None)
        found = (OTHER, 0.0) if stem is None else (INSULT, self.insults[stem])
        if len(self) < 1_000_000:
            self[word] = found
        return found


def _tokens(text: str | None) -> Iterator[list[str]]:
    text, at = (text or "").lower(), 0
    while at < len(text):
        gap = _BREAK.search(text, at + STRIDE)
        end = gap.end() if gap else len(text)
        yield _TOKEN.findall(text, at, end)
        at = end


def _matcher(insults: dict[str, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    arcs, place = grammar().arcs, {symbol: k for k, symbol in enumerate(PATTERNS.values())}

    def weigh(text: str | None, lexicon: _Lexicon) -> list[float]:
        """The weight of what matches each pattern."""
        sums, state, weight = [0.0] * len(place), 0, 0.0
        for tokens in _tokens(text):
            read = [lexicon[x] for x in tokens]
            hits = [k for k, (kind, _) in enumerate(read) if kind in (INSULT, THREAT)]
            upto = 0
            for hit in hits:
                if hit < upto:
                    continue
                # The clause around the hit; no other clause needs the machine.
                at = hit
                while at > upto and read[at - 1][0] != END:
                    at -= 1
                state = 0
                while at < len(read):
                    kind, weight = read[at]
                    state, out = arcs[state][kind]
                    at += 1
                    if out in place:
                        sums[place[out]] += weight or LISTED_WEIGHT
                    if kind == END:
                        break
                upto = at
        return sums

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _Lexicon(insults)
        for batch in batches:
            sums = np.array([weigh(x.as_py(), lexicon) for x in batch.column("text")]).reshape(-1, len(place))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, sums.T)], names=["doc_id", *PATTERNS])

    return match


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """doc_id, score and the weight of each pattern found, for each row of docs.

    docs: doc_id and text. labels: doc_id and toxic (1 or 0); only labels of
    documents where learn_from holds are used. Other columns are ignored. score
    is the probability of the label 1. Null and empty texts match nothing and
    have the score of clean texts. Without labels the lists above decide alone.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    labels = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").cast("long"), F.col("toxic") == 1).toDF("doc_id", "toxic")
    labels = labels.where(F.lit(True) if learn_from is None else learn_from)
    share = MAX_EXAMPLES / max(1, labels.count())
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    labels = F.broadcast(settled(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))))
    found = settled(docs.mapInArrow(_matcher(learn_insults(docs.join(labels, "doc_id"))), f"doc_id long, {', '.join(f'{x} double' for x in PATTERNS)}"))
    weights = _fit(found.join(labels, "doc_id").groupBy(*PATTERNS, "toxic").agg(F.count("*").alias("n")).collect())
    odds = sum((F.col(x) * float(w) for x, w in zip(PATTERNS, weights[1:], strict=True)), F.lit(float(weights[0])))
    return found.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"), *PATTERNS)


def learn_insults(examples: DataFrame) -> dict[str, float]:
    """Stems that mark toxic texts, with their log odds, from rows with text and a boolean column toxic."""
    n = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    n_toxic, n_clean = n.get(True, 0), n.get(False, 0)
    least = max(2.0, MIN_EVIDENCE / 2 / max(0.1, log((n_toxic + n_clean + 1) / (n_toxic + 1))))
    contexts = F.bit_count("contexts") >= CONTEXT_BITS / 2 * (1 - (1 - 1 / CONTEXT_BITS) ** F.col("texts"))
    in_toxic = (
        examples.where("toxic").select("text").mapInArrow(_count_stems, "stem string, texts long, contexts long")
        .groupBy("stem").agg(F.sum("texts").alias("texts"), F.bit_or("contexts").alias("contexts")).where(contexts & (F.col("texts") >= least)).collect()
    )
    toxic = {r["stem"]: r["texts"] for r in in_toxic} | dict.fromkeys(INSULTS, 0) | {r["stem"]: r["texts"] for r in in_toxic if r["stem"] in INSULTS}
    shared = examples.sparkSession.sparkContext.broadcast(frozenset(toxic))
    clean = examples.where("not toxic").select("text").mapInArrow(_counter_of(shared), "stem string, texts long").groupBy("stem").agg(F.sum("texts")).collect()
    clean = dict(map(tuple, clean))

    def evidence(stem: str) -> float:
        a, b = toxic[stem], clean.get(stem, 0)
        part = lambda k, m: k * log(k / m) if k else 0.0
        split = part(a, n_toxic) + part(n_toxic - a, n_toxic) + part(b, n_clean) + part(n_clean - b, n_clean)
        return 2 * (split - part(a + b, n_toxic + n_clean) - part(n_toxic + n_clean - a - b, n_toxic + n_clean))

    def log_odds(stem: str) -> float:
        return log((toxic[stem] + 0.5) / (n_toxic + 1)) - log((clean.get(stem, 0) + 0.5) / (n_clean + 1))

    insults: dict[str, float] = {}
    for word in INSULTS:
        texts = toxic[word] + clean.get(word, 0)
        insults[word] = (LISTED_TEXTS * LISTED_WEIGHT + texts * log_odds(word)) / (LISTED_TEXTS + texts) if texts else LISTED_WEIGHT
    # Of stems that begin each other, the one with most evidence counts, and the longer one if they are equal.
    taken = {word[:k] for word in INSULTS for k in STEM_LETTERS}
    for _, _, stem in sorted(((round(evidence(x), 6), len(x), x) for x in toxic if x not in insults), reverse=True):
        begins = {stem[:k] for k in STEM_LETTERS if k <= len(stem)}
        if evidence(stem) >= MIN_EVIDENCE and toxic[stem] >= clean.get(stem, 0) and stem not in taken and not begins & insults.keys():
            insults[stem] = log_odds(stem)
            taken |= begins
    return insults


def _stems(words: set[str] | dict[str, int]) -> Iterator[tuple[str, str]]:
    for word in words:
        for k in STEM_LETTERS:
            if k > len(word):
                break
            yield word[:k], word


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each stem is, and a set of up to 64 kinds of words before it, as bits."""
    texts: Counter[str] = Counter()
    contexts: dict[str, int] = {}
    for batch in batches:
        for text in batch.column("text"):
            before: dict[str, int] = {}
            for tokens in _tokens(text.as_py()):
                for last, word in zip(["", *tokens], tokens, strict=False):
                    before[word] = before.get(word, 0) | 1 << crc32(last.encode()) % CONTEXT_BITS
            own: dict[str, int] = {}
            for stem, word in _stems(before):
                own[stem] = own.get(stem, 0) | before[word]
            texts.update(own.keys())
            for stem, bits in own.items():
                contexts[stem] = contexts.get(stem, 0) | bits
    bits = np.array([contexts[x] for x in texts], dtype=np.uint64).view(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(texts), pa.string()), pa.array(list(texts.values()), pa.int64()), pa.array(bits)], names=["stem", "texts", "contexts"])


def _counter_of(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many texts each of the given stems is."""
        wanted, texts, known = shared.value, Counter(), {}
        for batch in batches:
            for text in batch.column("text"):
                found: set[str] = set()
                for tokens in _tokens(text.as_py()):
                    for word in set(tokens):
                        if word not in known and len(known) < 1_000_000:
                            known[word] = tuple(stem for stem, _ in _stems({word}) if stem in wanted)
                        found.update(known[word] if word in known else (stem for stem, _ in _stems({word}) if stem in wanted))
                texts.update(found)
        yield pa.RecordBatch.from_arrays([pa.array(list(texts), pa.string()), pa.array(list(texts.values()), pa.int64())], names=["stem", "texts"])

    return count


def _fit(rows: list) -> np.ndarray:
    """Weights of a logistic regression, drawn towards those that patterns start with."""
    weights = _PRIOR.copy()
    if not rows:
        return weights
    x = np.array([[1.0, *(r[c] for c in PATTERNS)] for r in rows])
    toxic, n = np.array([r["toxic"] for r in rows], dtype=float), np.array([r["n"] for r in rows], dtype=float)
    pull = np.array([0.1, *[1.0] * len(PATTERNS)])

    def loss(w: np.ndarray) -> float:
        odds = x @ w
        return float(n @ (np.logaddexp(0, odds) - toxic * odds) + pull @ (w - _PRIOR) ** 2 / 2)

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        slope = x.T @ (n * (p - toxic)) + pull * (weights - _PRIOR)
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.diag(pull), slope)
        size = 1.0
        while size > 1e-6 and loss(weights - size * step) > loss(weights):
            size /= 2
        weights = weights - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return weights

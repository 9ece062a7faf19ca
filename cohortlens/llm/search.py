"""Ranked lexical search over whole texts, without an index that outlives the queries.

A document's score for a query is a sum over the query's terms: rare terms
weigh more, repeats within a document count less and less, and long documents
need more of them. All of it is integer arithmetic, so that equal inputs give
equal ranks everywhere.

Texts are read once. Each task keeps, block by block, where the queries' terms
stand, and sums up how many documents hold each. The second pass scores blocks by
a hybrid of the two classic orders. A query's short posting lists are summed
term at a time into one list of partial scores. That list and the long ones are
then walked document at a time: lists that cannot lift a document among the best
on their own are only looked up for documents that other lists bring up, and
only while these can still get there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import settled
from cohortlens.llm.words import text_blocks, word_hashes

#: Bytes of query text searched for at a time. It bounds what tasks and the driver hold of the queries.
QUERY_BYTES = 32 << 20
#: Posting lists with fewer documents of a block, taken together, than this share of it are summed up front.
SHORT_SHARE = 1 / 8
#: Documents of a block that are walked first; each further stretch is twice as long.
FIRST_STRETCH = 512

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_GAPS = np.ones(256, dtype=bool)
for _first, _last in ("09", "AZ", "az", "\x80\xff"):
    _GAPS[ord(_first):ord(_last) + 1] = False

_INDEX_SCHEMA = "doc_ids binary, lengths binary, terms binary, sizes binary, docs binary, counts binary"


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents of each query: item_id, rank (from 1), doc_id and score.

    docs: doc_id and text. queries: item_id and text. Other columns are ignored.
    Equal scores rank by ascending doc_id. A query has fewer rows, or none, if
    fewer documents score above 0. Null texts have no terms. Documents without
    doc_id count in the statistics, but are not returned. Queries that agree in
    item_id and text are one query.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    queries = queries.select("item_id", "text").distinct()
    parts = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    found = [_search(docs, queries.where(part == n) if parts > 1 else queries, k) for n in range(parts)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _search(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    rows = queries.orderBy("item_id", "text").collect()
    asked = [Counter(_terms(r["text"]).tolist()) for r in rows]
    terms = np.array(sorted(set().union(*asked)), dtype=np.uint64)
    index = settled(docs.mapInArrow(_indexer(terms), f"{_INDEX_SCHEMA}, n_docs long, n_terms long"))
    n_docs, n_terms = index.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n_docs", "n_terms"))).first()
    spread = index.select("terms", "sizes").mapInArrow(_sizes, "term int, size long").groupBy("term").agg(F.sum("size").alias("size")).collect()
    weights = {r["term"]: floor(1000 * log((2 * n_docs + 2) / (2 * r["size"] + 1))) for r in spread}
    # Each query's terms, with the weight of all their repeats in the query.
    weighted = []
    for count in asked:
        places = np.searchsorted(terms, np.array(list(count), dtype=np.uint64)).tolist()
        found = [(x, n * weights[x]) for x, n in zip(places, count.values(), strict=True) if weights.get(x)]
        weighted.append(np.array(found, dtype=np.int64).reshape(-1, 2))
    shared = spark.sparkContext.broadcast(weighted)
    best = index.select(*(x.split()[0] for x in _INDEX_SCHEMA.split(", "))).mapInArrow(_scorer(shared, n_docs, n_terms, k), "query int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    items = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(rows)], f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return (
        best.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(items), "query")
        .select("item_id", "rank", "doc_id", "score")
    )


def _terms(text: str | None) -> np.ndarray:
    """The hashes of a text's terms in order."""
    _, data, starts = next(text_blocks(pa.array([text], pa.string())))
    return word_hashes(data, starts, _GAPS)[0]


def _indexer(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per batch of documents, the postings of terms, list after list."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, keys, counts = [], [], []
            for row, data, starts in text_blocks(batch.column("text")):
                found, first = word_hashes(data, starts, _GAPS)
                lengths.append(np.diff(first))
                at = np.searchsorted(terms, found)
                known = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == found) if len(terms) else at[:0]
                doc = np.searchsorted(first, known, "right") - 1 + row
                # A term and a document share a number, which sorts by term, then document.
                key, count = np.unique(at[known].astype(np.int64) * len(batch) + doc, return_counts=True)
                keys.append(key)
                counts.append(count)
            lengths, keys, counts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (lengths, keys, counts))
            order = np.argsort(keys, kind="stable")
            of, docs = np.divmod(keys[order], max(1, len(batch)))
            own, sizes = np.unique(of, return_counts=True)
            # Rows without doc_id are marked by a negative length once they are counted.
            ids = batch.column("doc_id")
            stored = np.where(ids.is_valid().to_numpy(zero_copy_only=False), lengths, -1)
            columns = [ids.fill_null(0).to_numpy(zero_copy_only=False), stored, own, sizes, docs, counts[order]]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([x.astype(kind).tobytes()], pa.binary()) for x, kind in zip(columns, _KINDS, strict=True)),
                 pa.array([int(np.count_nonzero(lengths))], pa.int64()), pa.array([int(lengths.sum())], pa.int64())],
                names=[*(x.split()[0] for x in _INDEX_SCHEMA.split(", ")), "n_docs", "n_terms"],
            )

    return index


#: Types of the arrays in an index row.
_KINDS = (np.int64, np.int64, np.int32, np.int32, np.int32, np.int32)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each block hold each term."""
    for batch in batches:
        for terms, sizes in zip(batch.column("terms"), batch.column("sizes"), strict=True):
            terms, sizes = (np.frombuffer(x.as_buffer(), dtype=np.int32) for x in (terms, sizes))
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(sizes.astype(np.int64))], names=["term", "size"])


def _scorer(shared, n_docs: int, n_terms: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best documents of each query among all that a task reads."""
        queries = shared.value
        best = [_Best(k) for _ in queries]
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                block = _Block(*(np.frombuffer(x.as_buffer(), dtype=kind) for x, kind in zip(row, _KINDS, strict=True)), n_docs, n_terms)
                for query, top in zip(queries, best, strict=True):
                    block.search(query, top)
        sizes = [len(x.scores) for x in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)),
             *(pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in ([b.doc_ids for b in best], [b.scores for b in best]))],
            names=["query", "doc_id", "score"],
        )

    return score


class _Best:
    """The best documents of a query so far."""

    def __init__(self, k: int) -> None:
        self.k, self.doc_ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """What a document must score to get in. An equal score may do, by its doc_id."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids, scores = np.concatenate((self.doc_ids, doc_ids)), np.concatenate((self.scores, scores))
        order = np.lexsort((doc_ids, -scores))[:self.k]
        self.doc_ids, self.scores = doc_ids[order], scores[order]


class _Block:
    """Posting lists of some documents. A posting's impact is its score by a term of weight 1."""

    def __init__(self, doc_ids, lengths, terms, sizes, docs, counts, n_docs: int, n_terms: int) -> None:
        self.doc_ids, self.terms, self.docs, self.named = doc_ids, terms, docs, lengths >= 0
        self.ends = np.cumsum(sizes, dtype=np.int64)
        norm = 75 + 25 * lengths * n_docs // max(1, n_terms)
        counts = counts.astype(np.int64)
        self.impacts = np.where(self.named[docs], 1_000_000_000 * counts // np.maximum(1, 1000 * counts + 12 * norm[docs]), 0)
        self.most = np.maximum.reduceat(self.impacts, self.ends - sizes) if len(sizes) else self.ends

    def _lists(self, query: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """(documents, scores, highest score) of each of the query's terms here, by length; the short ones are summed into one."""
        at = np.searchsorted(self.terms, query[:, 0])
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == query[here, 0]
        at, weights = at[here], query[here, 1]
        first = np.where(at > 0, self.ends[at - 1], 0)
        size = self.ends[at] - first
        order = np.argsort(size, kind="stable")
        n_short = int(np.searchsorted(np.cumsum(size[order]), SHORT_SHARE * len(self.doc_ids), "right"))
        pick = lambda x: slice(first[x], first[x] + size[x])
        lists = [(self.docs[pick(x)], self.impacts[pick(x)] * weights[x], int(self.most[at[x]] * weights[x])) for x in order]
        if n_short > 1:
            docs, scores = (np.concatenate([x[n] for x in lists[:n_short]]) for n in (0, 1))
            by_doc = np.argsort(docs, kind="stable")
            docs, scores = docs[by_doc], scores[by_doc]
            start = np.flatnonzero(np.diff(docs, prepend=-1))
            scores = np.add.reduceat(scores, start)
            lists[:n_short] = [(docs[start], scores, int(scores.max()))]
        return lists

    def search(self, query: np.ndarray, best: _Best) -> None:
        lists = sorted(self._lists(query), key=lambda x: x[2])
        bounds = np.cumsum([x[2] for x in lists])
        low, stretch = 0, FIRST_STRETCH
        while low < len(self.doc_ids) and lists:
            high = low + stretch
            # The first lists together can't lift a document among the best.
            rest = int(np.searchsorted(bounds, best.least()))
            if rest == len(lists):
                return
            scores = np.zeros(stretch, dtype=np.int64)
            for docs, own, _ in lists[rest:]:
                cut = slice(*np.searchsorted(docs, (low, high)))
                scores[docs[cut] - low] += own[cut]
            docs = np.flatnonzero(scores)
            scores, docs = scores[docs], docs + low
            for n in range(rest - 1, -1, -1):
                able = scores + bounds[n] >= best.least()
                docs, scores = docs[able], scores[able]
                at = np.searchsorted(lists[n][0], docs)
                at[at == len(lists[n][0])] = 0
                scores = scores + np.where(lists[n][0][at] == docs, lists[n][1][at], 0)
            good = (scores >= best.least()) & self.named[docs]
            best.add(self.doc_ids[docs[good]], scores[good])
            low, stretch = high, 2 * stretch

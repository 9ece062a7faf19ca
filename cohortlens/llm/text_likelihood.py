"""Text log-probabilities by prediction by partial matching (PPM), trained on the corpus.

A trie of byte contexts counts which byte follows up to ORDER bytes. A byte not
seen after the longest known context is escaped to the next shorter one, where
the bytes seen after the longer one are excluded. The escape estimate is PPM
method D: each different byte after a context gives half a count to the escape.

The trie and the word counts grow with the corpus, so no task holds them. Texts
lie in blocks of bounded size. Each block counts its own contexts and words;
these counts meet, partitioned by context and word, and go back as totals to
the blocks that asked for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import mixed, text_blocks, word_hashes

ORDER = 5
BLOCK_BYTES = 24 << 20
#: Parts of all counts for each block of texts, so that a part stays about as large however many texts there are.
_PARTS_PER_BLOCK = 2
#: Two bytes that UTF-8 never has: before a text, and its end.
_START, _END = 0xFE, 0xFF
#: All bytes but _START may follow.
_SYMBOLS = 255
#: The token at the end of each text.
_END_TOKEN = np.uint64(1)

_PART_SCHEMA = "part int, block long, words binary, word_counts binary, codes binary, code_counts binary"
_TOTAL_SCHEMA = f"{_PART_SCHEMA}, tokens long, vocabulary long"
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def score_texts(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probabilities of all texts by a model of those not held out.

    docs: doc_id and text; other columns are ignored. A-Z count as a-z. Returns
    a row per row of docs: doc_id, held_out, n_tokens (words and one end),
    n_known (of them, those in training texts), train_tokens, base_score (by
    single words: each has its count plus 0.5, and so has one unknown word) and
    score (by the byte model, the end included). Null texts count as empty. With
    nothing to learn from, all bytes are equally likely.

    A task holds texts of about block_bytes and their counts; the result doesn't depend on it.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)))
    counts = texts.groupBy("block").applyInArrow(_counter(_PARTS_PER_BLOCK * blocks), _PART_SCHEMA)
    totals = counts.groupBy("part").applyInArrow(_add_up, _TOTAL_SCHEMA)
    return texts.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_score_block, _SCORE_SCHEMA)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of each one's counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


class _Tally:
    """Counts of keys from many arrays, merged whenever they have doubled."""

    def __init__(self) -> None:
        self.found, self.waiting, self.size = (np.zeros(0, np.uint64), np.zeros(0, np.int64)), [], 0

    def add(self, keys: np.ndarray, weights: np.ndarray) -> None:
        """weights: 1 or 0 for each key; a key may have only zeros."""
        for weight in (0, 1):
            some = np.sort(keys[weights == weight])
            if len(some):
                first = np.flatnonzero(np.concatenate(([True], some[1:] != some[:-1])))
                self.waiting.append((some[first], np.diff(first, append=len(some)) * weight))
                self.size += len(first)
        if self.size > 2 * len(self.found[0]) + (1 << 20):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        self.found = _summed(*(np.concatenate(x) for x in zip(self.found, *self.waiting, strict=True)))
        self.waiting, self.size = [], 0
        return self.found


def _codes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and end, its ORDER bytes of context and itself in one number; and each text's first."""
    n_texts = len(starts) - 1
    text = np.repeat(np.arange(n_texts), np.diff(starts))
    padded = np.full(len(data) + n_texts * (ORDER + 1), _START, dtype=np.uint8)
    at = np.arange(len(data)) + text * (ORDER + 1) + ORDER
    ends = starts[1:] + np.arange(1, n_texts + 1) * (ORDER + 1) - 1
    padded[at], padded[ends] = data, _END
    rolled = np.zeros(len(padded) - ORDER, dtype=np.uint64)
    for k in range(ORDER + 1):
        rolled = (rolled << np.uint64(8)) | padded[k:k + len(rolled)]
    symbol = np.zeros(len(padded), dtype=bool)
    symbol[at], symbol[ends] = True, True
    return rolled[symbol[ORDER:]], starts[:-1] + np.arange(n_texts)


def _of_order(codes: np.ndarray, order: int) -> np.ndarray:
    """Codes with the last order bytes of context only, marked with the order."""
    return (codes & np.uint64((1 << 8 * (order + 1)) - 1)) | np.uint64(order << 56)


def _tokens(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text followed by its end; and each text's first token."""
    words, first = word_hashes(data, starts)
    return np.insert(words, first[1:], _END_TOKEN), first[:-1] + np.arange(len(starts) - 1)


def _table(schema: str, columns: list) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.table([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields])


def _blocks(texts: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in texts.to_batches():
        train = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        for row, data, starts in text_blocks(batch.column("text")):
            yield train[row:row + len(starts) - 1], data, starts


def _counter(parts: int):
    def count(texts: pa.Table) -> pa.Table:
        """A block's words and contexts with their counts in training texts, by part."""
        words, codes = _Tally(), _Tally()
        for train, data, starts in _blocks(texts):
            for tally, (keys, first) in ((words, _tokens(data, starts)), (codes, _codes(data, starts))):
                tally.add(keys, np.repeat(train, np.diff(first, append=len(keys))))
        (words, word_counts), (codes, code_counts) = words.total(), codes.total()
        by_order = [_summed(_of_order(codes, k), code_counts) for k in range(ORDER + 1)]
        codes, code_counts = (np.concatenate(x) for x in zip(*by_order, strict=True))
        columns = _by_part(parts, words, words, word_counts) + _by_part(parts, codes >> np.uint64(8), codes, code_counts)
        block = texts.column("block")[0].as_py()
        return _table(_PART_SCHEMA, [range(parts), [block] * parts, *columns])

    return count


def _by_part(parts: int, keys: np.ndarray, *columns: np.ndarray) -> list[list[bytes]]:
    """Each column's bytes for every part, which a row's key decides."""
    part = (mixed(keys) % np.uint64(parts)).astype(np.uint32)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(1, parts))
    return [[x.tobytes() for x in np.split(column[order], cuts)] for column in columns]


def _arrays(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype=kind) for x in table.column(name)]


def _add_up(part: pa.Table) -> pa.Table:
    """For each block, the totals of its words, and of all that follows its contexts."""
    words, codes = _arrays(part, "words", np.uint64), _arrays(part, "codes", np.uint64)
    vocabulary, counts = _summed(np.concatenate(words), np.concatenate(_arrays(part, "word_counts", np.int64)))
    trie, follow = _summed(np.concatenate(codes), np.concatenate(_arrays(part, "code_counts", np.int64)))
    trie, follow = trie[follow > 0], follow[follow > 0]
    contexts, rows = trie >> np.uint64(8), []
    for asked, seen in zip(words, codes, strict=True):
        wanted = np.unique(seen >> np.uint64(8))
        low, high = (np.searchsorted(contexts, wanted, side) for side in ("left", "right"))
        at = np.repeat(high - np.cumsum(high - low), high - low) + np.arange((high - low).sum())
        rows.append([x.tobytes() for x in (asked, counts[np.searchsorted(vocabulary, asked)], trie[at], follow[at])])
    n = len(rows)
    return _table(
        _TOTAL_SCHEMA,
        [part.column("part"), part.column("block"), *zip(*rows, strict=True), [int(counts.sum())] * n, [int((counts > 0).sum())] * n],
    )


class _Index:
    """Finds the positions of keys in an array of different keys."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, bits = keys, max(4, int(2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.slots = np.full(1 << bits, -1, dtype=np.int32)
        left, at = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            again = self.slots[at] != left
            left, at = left[again], (at[again] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions, -1 for keys that are missing."""
        if not len(self.keys):
            return np.full(len(keys), -1, dtype=np.int32)
        at = self._slot(keys)
        found = self.slots[at]
        left = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(left):
            at[left] = (at[left] + 1) & self.mask
            found[left] = self.slots[at[left]]
            left = left[(found[left] >= 0) & (self.keys[found[left]] != keys[left])]
        return found


class _Trie:
    """Probabilities from the counts of what follows each context."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(codes)
        codes, self.counts = codes[order], counts[order].astype(np.float64)
        self.codes = _Index(codes)
        contexts = codes >> np.uint64(8)
        first = np.flatnonzero(np.concatenate(([True], contexts[1:] != contexts[:-1]))) if len(codes) else np.zeros(0, np.int64)
        self.contexts = _Index(contexts[first])
        add = lambda x: np.add.reduceat(x, first) if len(first) else np.zeros(0)
        self.seen, self.different = add(self.counts), np.diff(first, append=len(codes)).astype(np.float64)
        # What a context excludes from the next shorter one: the counts there of all that follows it.
        longer = (codes >> np.uint64(56)).astype(np.int64)
        self.excluded = np.zeros(len(first))
        if len(codes):
            below = np.zeros(len(codes), dtype=np.int32)
            for k in range(1, ORDER + 1):
                here = longer == k
                below[here] = self.codes.find(_of_order(codes[here], k - 1))
            self.excluded = add(np.where(longer > 0, self.counts[below], 0))
        of = np.repeat(np.arange(len(first)), self.different.astype(np.int64))
        self.direct = np.log10((self.counts - 0.5) / self.seen[of]) if len(codes) else np.zeros(0)

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        found = self.codes.find(_of_order(codes, ORDER))
        logs = np.where(found >= 0, self.direct[found] if len(self.direct) else 0.0, 0.0)
        left = np.flatnonzero(found < 0)
        seen_above, different_above = np.zeros(len(left)), np.zeros(len(left))
        for k in range(ORDER, -1, -1):
            code = _of_order(codes[left], k)
            context = self.contexts.find(code >> np.uint64(8))
            known = np.flatnonzero(context >= 0)
            at = context[known]
            seen, different = self.seen[at] - seen_above[known], self.different[at] - different_above[known]
            symbol = self.codes.find(code[known])
            # If all that follows this context is excluded, the escape is certain.
            weight = np.where(symbol >= 0, self.counts[symbol] - 0.5 if len(self.counts) else 1.0, different / 2)
            logs[left[known]] += np.where(seen > 0, np.log10(np.maximum(weight, 1e-300) / np.maximum(seen, 1e-300)), 0.0)
            seen_above[known], different_above[known] = self.excluded[at], self.different[at]
            stay = np.ones(len(left), dtype=bool)
            stay[known[symbol >= 0]] = False
            left, seen_above, different_above = left[stay], seen_above[stay], different_above[stay]
        logs[left] -= np.log10(_SYMBOLS - different_above)
        return logs


def _score_block(texts: pa.Table, totals: pa.Table) -> pa.Table:
    words, counts = (np.concatenate(_arrays(totals, name, kind)) for name, kind in (("words", np.uint64), ("word_counts", np.int64)))
    trie = _Trie(*(np.concatenate(_arrays(totals, name, kind)) for name, kind in (("codes", np.uint64), ("code_counts", np.int64))))
    n_train, vocabulary = (sum(totals.column(c).to_pylist()) for c in ("tokens", "vocabulary"))
    words = _Index(words)
    logs = np.log10((counts + 0.5) / (n_train + 0.5 * (vocabulary + 1)))
    out: list[list] = [[], [], [], []]
    for _, data, starts in _blocks(texts):
        tokens, first = _tokens(data, starts)
        at = words.find(tokens)
        codes, begin = _codes(data, starts)
        for column, values in zip(
            out,
            (np.diff(first, append=len(tokens)), np.add.reduceat(counts[at] > 0, first, dtype=np.int64),
             np.add.reduceat(logs[at], first), np.add.reduceat(trie.log_probabilities(codes), begin)),
            strict=True,
        ):
            column.append(values)
    n_tokens, n_known, base, score = map(np.concatenate, out)
    return _table(
        _SCORE_SCHEMA,
        [texts.column("doc_id").combine_chunks(), texts.column("held_out").combine_chunks(), n_tokens, n_known, np.full(len(n_tokens), n_train), base, score],
    )

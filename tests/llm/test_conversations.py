"""Conversation repair against a plain search over all edits. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from cohortlens.llm import conversations as module
from cohortlens.llm.conversations import conversation_digests, repair_conversations


def _plain(rows):
    """What repair_conversations and conversation_digests say of one conversation's (turn, role, text)."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    faults, seen = [], set()
    for _, role, text in rows:
        end = (text or "").rstrip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    roles = [(r[1] or "o")[0] for r in rows]
    allowed = lambda done, role: role == "u" and (done in ("", "s") or done[-1] == "a") or role == "a" and done[-1:] == "u" or role == "s" and not done

    @cache
    def best(k, state, inserts=0):
        """(cost, audit, roles) from row k on. state: the roles so far, cut down to what matters."""
        ways = [(0, "", "")] if k == len(rows) and (not state or state[-1] == "a") else []

        def go(cost, letter, role, k, inserts=0):
            more = best(k, (role or state)[-1:], inserts)
            if more:
                ways.append((cost + more[0], letter + more[1], role + more[2]))

        for role in "ua":
            if inserts < 3 and allowed(state, role):
                go(5, "I", role, k, inserts + 1)
        if k < len(rows):
            go(2, "D", "", k + 1)
            if faults[k] not in ("blank", "duplicate"):
                extra = 5 if faults[k] else 0
                if allowed(state, roles[k]):
                    go(extra, "K", roles[k], k + 1)
                for role in "ua":
                    if allowed(state, role):
                        go(1 + extra, "R", role, k + 1)
        return min(ways, default=None)

    cost, audit, out = best(0, "")
    lines, k, names = [], 0, {"u": "user", "a": "assistant"}
    left = iter(out)
    for letter in audit:
        if letter == "I":
            lines.append(f"{names[next(left)]}:")
        else:
            if letter != "D":
                role = next(left)
                lines.append(f"{rows[k][1] if letter == 'K' else names[role]}:{rows[k][2]}")
            k += 1
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit), hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None


def _conversations(rng):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No", "", " \n", None, "Why?", "É ü!", "one. two", "Done. \t"]
    out = []
    for conv in range(120):
        n = rng.choice([1, 2, 3, 5, 9]) if conv else 90
        for turn in range(n):
            tidy = rng.random() < 0.7
            role = ("user", "assistant")[turn % 2] if tidy else rng.choice(roles)
            out.append((conv, None if rng.random() < 0.02 and conv % 7 == 3 and turn == 0 else turn + turn // 4, role, f"t{turn} {conv}." if tidy else rng.choice(texts)))
    return out


@pytest.mark.parametrize("chunk_bits", [1, 12])
def test_repairs_equal_plain_search(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(module, "CHUNK_BITS", chunk_bits)
    rows = _conversations(random.Random(chunk_bits))
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows], "conv_id long, turn long, role string, text string, at int, fault string").repartition(5)
    repair = repair_conversations(df)
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.summary.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()}
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repair.turns).collect()}
    by_conv = {}
    for conv, *row in rows:
        by_conv.setdefault(conv, []).append(row)
    for conv, mine in by_conv.items():
        want, digest = _plain(mine)
        assert got[conv] == want, mine
        assert digests.get(conv) == digest, mine
    assert len(got) == len(by_conv)


def test_no_rows_and_missing_ids(spark):
    schema = "conv_id long, turn long, role string, text string"
    empty = repair_conversations(spark.createDataFrame([], schema))
    assert empty.summary.count() == 0 and conversation_digests(empty.turns).count() == 0
    rows = [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hi!"), (3, None, None, None)]
    repair = repair_conversations(spark.createDataFrame(rows, schema))
    assert {(r["conv_id"], r["audit"], r["gaps"]) for r in repair.summary.collect()} == {(None, "KK", 0), (3, "D", 0)}
    assert conversation_digests(repair.turns).collect() == [(None, hashlib.sha256(b"user:Hi.\nassistant:Hi!").hexdigest())]

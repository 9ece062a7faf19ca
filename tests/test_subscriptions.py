"""Plan changes and merged periods against direct Python versions of their
rules, on small hand-built subscription rows with same-day plan mixes, NULL
plans, repeated rows, NULL members, open ends and touching ranges."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from cohortlens.operators import subscriptions as sb
from tests.conftest import rows_of_spark

SCHEMA = "member_id bigint, plan_type string, start_date date, end_date date, auto_renew boolean"


def d(month, day):
    return dt.date(2024, month, day)


ROWS = [
    # one member with many updates, several on one day
    (1, "free", d(1, 1), d(1, 31), True),
    (1, "pro", d(1, 1), d(2, 10), True),
    (1, "pro", d(1, 1), d(2, 10), True),
    (1, "pro", d(1, 1), d(2, 20), False),
    (1, "basic", d(1, 1), None, None),
    (1, "pro", d(2, 11), d(3, 1), True),
    (1, "free", d(2, 21), d(2, 25), True),
    (1, None, d(3, 5), d(3, 6), True),
    (1, "enterprise", d(3, 5), d(4, 1), True),
    (1, "pro", d(4, 2), None, True),
    (1, "pro", d(5, 1), d(5, 3), True),
    (1, "free", None, d(5, 3), True),
    (1, "free", d(6, 1), d(5, 1), True),
    # NULL plan on its own day between two plans
    (2, "free", d(1, 3), d(1, 4), True),
    (2, None, d(1, 5), d(1, 6), True),
    (2, "pro", d(1, 7), d(1, 9), True),
    (2, "pro", d(1, 10), d(1, 12), False),
    (2, "pro", d(1, 14), d(1, 15), True),
    # NULL members form one member
    (None, "free", d(2, 1), d(2, 2), True),
    (None, "pro", d(2, 3), None, True),
    (None, "Pro", d(2, 3), d(2, 4), True),
    (3, "pro", d(7, 1), d(7, 1), None),
]


def _nulls_first(plan):
    return (plan is not None, plan or "")


def brute_plan_changes(rows):
    by_member = defaultdict(set)
    for m, p, s, e, a in rows:
        if s is not None:
            by_member[m].add((m, p, s, e, a))
    out = Counter()
    for items in by_member.values():
        ordered = sorted(items, key=lambda r: (r[2], _nulls_first(r[1])))
        for prev, cur in zip(ordered, ordered[1:]):
            if prev[1] is not None and cur[1] is not None and prev[1] != cur[1]:
                out[(cur[2].replace(day=1), prev[1], cur[1])] += 1
    return [(m, f, t, n) for (m, f, t), n in out.items()]


def brute_periods(rows):
    far = dt.date(9999, 12, 31)
    groups = defaultdict(set)
    for m, p, s, e, a in rows:
        if s is not None and (e is None or e >= s):
            groups[(m, p)].add((s, e, a))
    out = []
    for (m, p), items in groups.items():
        ordered = sorted(items, key=lambda r: (r[0], r[1] or far))
        chains, reach = [], None
        for s, e, a in ordered:
            if reach is None or (s - reach).days > 1:
                chains.append([])
            chains[-1].append((s, e))
            reach = max(reach or s, e or far)
        for c in chains:
            end = None if any(e is None for _, e in c) else max(e for _, e in c)
            out.append((m, p, min(s for s, _ in c), end, len(c)))
    return out


def test_plan_changes_equal_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    want = rows_of_spark(spark.createDataFrame(brute_plan_changes(ROWS), "month date, from_plan string, to_plan string, n_changes bigint"))
    assert rows_of_spark(sb.plan_changes(df)) == want


def test_subscription_periods_equal_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    schema = "member_id bigint, plan_type string, period_start date, period_end date, n_rows bigint"
    want = rows_of_spark(spark.createDataFrame(brute_periods(ROWS), schema))
    assert rows_of_spark(sb.subscription_periods(df)) == want

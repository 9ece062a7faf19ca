"""Export records, batching, CSV parsing, validation and the dry run."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import types as T
from cohortlens.operators import export_sql as X
from cohortlens.plans import jobs
from cohortlens.sources.export_file import events_csv_fields, read_events_csv
from tests.conftest import assert_same_rows, data_dir

EVENTS_SCHEMA = "member_id bigint, event_date date, feature string, event_name string, received_at timestamp"


@pytest.mark.parametrize(
    "name,sql",
    [
        ("event_payloads", X.EVENT_PAYLOADS_SQL),
        ("event_dedup", X.EVENT_DEDUP_SQL),
        ("insert_id_collisions", X.INSERT_ID_COLLISIONS_SQL),
    ],
)
def test_records_match_reference_sql(spark, sf001, duck001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck001, sql)


def test_batches_carry_every_record_once(spark, sf001):
    batches = jobs.event_batches(spark, sf001).collect()
    payloads = jobs.event_payloads(spark, sf001).selectExpr("to_json(struct(*)) AS j").collect()
    want = Counter(json.dumps(json.loads(r["j"]), sort_keys=True) for r in payloads)
    got = Counter()
    by_shard = {}
    for b in batches:
        body = json.loads(b["body"])
        assert set(body) == {"events"} and "api_key" not in b["body"]
        assert len(body["events"]) == b["n_events"] and 1 <= b["n_events"] <= 10
        for e in body["events"]:
            got[json.dumps(e, sort_keys=True)] += 1
        by_shard.setdefault(b["shard"], []).append((b["batch_no"], b["n_events"]))
    assert got == want
    for shard_batches in by_shard.values():
        shard_batches.sort()
        assert [n for n, _ in shard_batches] == list(range(len(shard_batches)))
        assert all(k == 10 for _, k in shard_batches[:-1])


# ---- the export file --------------------------------------------------------

_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?)?Z?$")


def _brute_time(text):
    m = _TIME.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        day = dt.date(int(y), int(mo), int(d))
        t = dt.time(int(h or 0), int(mi or 0), int(s or 0))
    except ValueError:
        return None
    ms = int((frac[1:4] + "00")[:3]) if frac else 0
    epoch = (day - dt.date(1970, 1, 1)).days * 86_400_000
    return epoch + ((t.hour * 60 + t.minute) * 60 + t.second) * 1000 + ms


def _brute_parse(lines):
    lines = sorted(lines)
    head = next(csv.reader([lines[0][1]]))
    pos = {c: head.index(c) for c in ("member_id", "event_date", "feature", "event_name")}
    out = {}
    for no, line in lines[1:]:
        if line.strip() == "":
            continue
        f = next(csv.reader([line]))
        vals = {c: (f[i] if i < len(f) else None) for c, i in pos.items()}
        if len(f) != len(head):
            reason = "field_count"
        elif any(v in (None, "") for v in vals.values()):
            reason = "missing_field"
        elif _brute_time(vals["event_date"]) is None:
            reason = "bad_date"
        else:
            reason = None
        out[no] = (vals, len(f), reason)
    return out


def _export_lines(folder):
    con = duckdb.connect()
    return con.execute(f"SELECT line_no, line FROM read_parquet('{folder}/export_lines.parquet')").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_parse_and_validation_match_brute_force(spark, scale):
    folder = data_dir(scale)
    want = _brute_parse(_export_lines(folder))
    got = {r["line_no"]: r for r in jobs.read_events_csv(spark, folder).collect()}
    assert set(got) == set(want)
    for no, (vals, n, _) in want.items():
        r = got[no]
        assert r["n_fields"] == n, (no, r, vals)
        for c, v in vals.items():
            assert r[c] == v, (no, c, r[c], v)
    invalid = {r["line_no"]: r["reason"] for r in jobs.invalid_export_rows(spark, folder).collect()}
    assert invalid == {no: w[2] for no, w in want.items() if w[2] is not None}
    dry = jobs.export_dry_run(spark, folder).first().asDict()
    n_valid = sum(1 for w in want.values() if w[2] is None)
    ids = {
        "_".join([w[0]["member_id"], w[0]["event_date"], w[0]["feature"], w[0]["event_name"]])
        for w in want.values()
        if w[2] is None
    }
    assert dry == {
        "n_rows": len(want),
        "n_invalid": len(want) - n_valid,
        "n_valid": n_valid,
        "n_unique_insert_ids": len(ids),
        "n_batches": -(-n_valid // 10),
        "n_pauses": n_valid // 10,
    }


def test_missing_header_column_fails(spark):
    df = spark.createDataFrame([(1, "event_date,feature,event_name"), (2, "2024-01-01,a,b")], "line_no bigint, line string")
    with pytest.raises(ValueError, match="member_id"):
        read_events_csv(df)

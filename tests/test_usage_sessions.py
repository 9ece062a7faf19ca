"""Usage sessions followed on the stream, with a stop and a restart, against plain SQL over the whole table."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from cohortlens.streaming.sources import read_table_stream
from cohortlens.streaming.usage_sessions import USAGE_SESSIONS_SQL, stream_usage_sessions, usage_sessions
from tests.conftest import assert_same_rows, data_dir, duck_for
from tests.test_streaming import _run_in_two_halves


def test_sessions_equal_reference_sql_after_a_restart(spark, scratch):
    run = lambda stream, base: stream_usage_sessions(stream, base, os.path.join(base, "checkpoint"))
    src, base = _run_in_two_halves(spark, scratch, "usage", "feature_events", "received_at", run)
    duck = duck_for(src)
    assert_same_rows(usage_sessions(spark, base), duck, USAGE_SESSIONS_SQL)
    late = "SELECT count(*) FROM feature_events WHERE member_id IS NOT NULL AND date_diff('day', event_date, CAST(received_at AS DATE)) NOT BETWEEN -1 AND 7"
    assert spark.read.parquet(os.path.join(base, "late")).count() == duck.execute(late).fetchone()[0] > 0
    # Of the open sessions, only those that a replay needs are kept.
    kept = [x for x in os.listdir(os.path.join(base, "sessions")) if os.path.exists(os.path.join(base, "sessions", x, "open=1"))]
    assert len(kept) < 5


def test_batches_extend_join_and_close_sessions(spark, tmp_path):
    day = lambda m, d: date(2024, m, d)
    batches = [
        [(1, day(1, 1), "run", day(1, 1)), (1, day(1, 8), "run", day(1, 8)), (2, day(1, 1), None, day(1, 2)), (3, day(1, 2), "run", day(1, 9))],
        [(1, day(1, 8), "swim", day(1, 10)), (1, day(1, 15), "run", day(1, 15)), (2, day(1, 9), "run", day(1, 9)), (4, day(1, 2), "run", day(1, 10)), (None, day(1, 9), "run", day(1, 9))],
        [(2, day(3, 1), "run", day(3, 1)), (2, day(3, 2), "run", day(3, 1)), (2, day(3, 3), "run", day(3, 1))],
    ]
    base, source = str(tmp_path), str(tmp_path / "source")
    for rows in batches:
        rows = [(m, d, f, "open", datetime(at.year, at.month, at.day, 12)) for m, d, f, at in rows]
        spark.createDataFrame(rows, "member_id long, event_date date, feature string, event_name string, received_at timestamp").coalesce(1).write.mode("append").parquet(source)
        stream_usage_sessions(read_table_stream(spark, source, "feature_events"), base, f"{base}/checkpoint").awaitTermination()
    assert {tuple(r) for r in usage_sessions(spark, base).collect()} == {
        (1, day(1, 1), day(1, 15), 3, 2), (2, day(1, 1), day(1, 1), 1, 0), (2, day(1, 9), day(1, 9), 1, 1), (2, day(3, 1), day(3, 2), 2, 1), (3, day(1, 2), day(1, 2), 1, 1),
    }
    assert sorted(r["member_id"] for r in spark.read.parquet(f"{base}/late").collect()) == [2, 4]
    assert usage_sessions(spark, f"{base}/none").count() == 0


@pytest.mark.parametrize("scale", ["odd"])
def test_one_batch_over_dirty_events(spark, tmp_path, scale):
    source = str(tmp_path / "source")
    spark.read.parquet(f"{data_dir(scale)}/feature_events.parquet").write.parquet(source)
    stream_usage_sessions(read_table_stream(spark, source, "feature_events"), str(tmp_path), str(tmp_path / "checkpoint")).awaitTermination()
    assert_same_rows(usage_sessions(spark, str(tmp_path)), duck_for(data_dir(scale)), USAGE_SESSIONS_SQL)

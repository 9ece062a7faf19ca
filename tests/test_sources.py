"""Raw tables are bound by name with declared types, and refuse bad input."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens.sources import bind_columns, load_raw_sources


def test_columns_bound_by_name_in_any_order(spark):
    df = spark.createDataFrame(
        [("pro", 7, dt.date(2024, 1, 1), "paid", "extra")],
        "plan_type string, member_id int, signup_date date, acquisition_channel string, note string",
    )
    out = bind_columns(df, "members")
    assert out.columns == ["member_id", "plan_type", "acquisition_channel", "signup_date"]
    assert dict(out.dtypes)["member_id"] == "bigint"


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "member_id bigint, day date")
    with pytest.raises(ValueError, match="metric_date"):
        bind_columns(df, "daily_metrics")


def test_uncastable_column_is_named(spark):
    df = spark.createDataFrame([(1, True)], "member_id bigint, metric_date boolean")
    with pytest.raises(TypeError, match="metric_date"):
        bind_columns(df, "daily_metrics")


def test_null_counts_per_declared_column(spark):
    members = spark.createDataFrame(
        [(1, None, "paid", None), (None, "pro", None, dt.date(2024, 1, 2)), (1, None, "paid", None)],
        "member_id bigint, plan_type string, acquisition_channel string, signup_date date",
    )
    rows = {(r["table_name"], r["column_name"]): (r["n_rows"], r["n_nulls"])
            for r in load_raw_sources({"members": members}).collect()}
    assert rows == {
        ("members", "member_id"): (3, 1),
        ("members", "plan_type"): (3, 2),
        ("members", "acquisition_channel"): (3, 1),
        ("members", "signup_date"): (3, 2),
    }

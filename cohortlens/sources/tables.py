"""Raw member-keyed tables, bound by column name with declared types."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.session import ensure_utc

# Declared input columns per raw table, in declaration order.
DECLARED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "feature_events": [
        ("member_id", "bigint"),
        ("event_date", "date"),
        ("feature", "string"),
        ("event_name", "string"),
        ("received_at", "timestamp"),
    ],
    "members": [
        ("member_id", "bigint"),
        ("plan_type", "string"),
        ("acquisition_channel", "string"),
        ("signup_date", "date"),
    ],
    "daily_metrics": [
        ("member_id", "bigint"),
        ("metric_date", "date"),
    ],
    "sessions": [
        ("member_id", "bigint"),
        ("session_start", "timestamp"),
        ("session_end", "timestamp"),
        ("device_type", "string"),
    ],
    "subscriptions": [
        ("member_id", "bigint"),
        ("plan_type", "string"),
        ("start_date", "date"),
        ("end_date", "date"),
        ("auto_renew", "boolean"),
    ],
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMES = (T.DateType, T.TimestampType, T.TimestampNTZType)

# Source types each declared type accepts. Text casts are checked row by row
# by Spark's ANSI casts, which raise on a value that does not convert.
_ACCEPTS = {
    "bigint": _INTEGRAL + (T.StringType, T.DecimalType),
    "date": _TIMES + (T.StringType,),
    "timestamp": _TIMES + (T.StringType,),
    "string": (T.StringType, T.VarcharType, T.CharType),
    "boolean": (T.BooleanType, T.StringType),
}


def bind_columns(df: DataFrame, table: str, columns=None) -> DataFrame:
    """Select the declared columns of ``table`` by name and cast them.

    Extra columns are ignored. A missing column or a column whose type cannot
    take the declared type raises, naming the column.
    """
    declared = columns if columns is not None else DECLARED_COLUMNS[table]
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, type_name in declared:
        if name not in fields:
            raise ValueError(f"{table}: declared column '{name}' is missing")
        src = fields[name]
        if not isinstance(src, _ACCEPTS[type_name]):
            raise TypeError(
                f"{table}: column '{name}' of type {src.simpleString()} "
                f"cannot take declared type {type_name}"
            )
        out.append(F.col(name).cast(type_name).alias(name))
    return df.select(*out)


def source_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_source(spark: SparkSession, name: str, base_dir: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` and bind its declared columns.

    Only the declared columns reach the scan's ReadSchema, and filters placed
    on the result are pushed into the Parquet reader.
    """
    ensure_utc(spark)
    return bind_columns(spark.read.parquet(source_path(base_dir, name)), name)


def load_raw_sources(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and null counts per declared column of each bound raw table.

    ``tables`` maps a raw table name to its DataFrame. One aggregation pass
    per table; the per-column counts are unpivoted into rows.
    """
    parts = []
    for name, df in tables.items():
        bound = bind_columns(df, name)
        cols = [c for c, _ in DECLARED_COLUMNS[name]]
        counts = bound.agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(cols)],
        )
        stacked = counts.select(
            F.lit(name).alias("table_name"),
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"nulls_{i}").alias("n_nulls"))
                        for i, c in enumerate(cols)
                    ]
                )
            ),
            "n_rows",
        )
        parts.append(stacked.select("table_name", "column_name", "n_rows", "n_nulls"))
    return reduce(DataFrame.unionByName, parts)

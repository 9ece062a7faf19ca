"""Streaming reads of the raw tables, bound to their declared columns."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.session import ensure_utc
from cohortlens.sources.tables import DECLARED_COLUMNS, bind_columns

_TYPES = {
    "bigint": T.LongType(),
    "date": T.DateType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def declared_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in DECLARED_COLUMNS[table]])


def read_table_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream of ``table`` rows.
    Files are taken oldest first; ``max_files_per_trigger`` bounds a batch."""
    ensure_utc(spark)
    reader = spark.readStream.schema(declared_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return bind_columns(reader.parquet(folder), table)


_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started within keep their state in RocksDB on the executors' disks, not in their memory."""
    before = {k: spark.conf.get(k, None) for k in _STATE_ON_DISK}
    for k, v in _STATE_ON_DISK.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def start(writer, checkpoint: str, trigger: dict | None = None):
    """Start a configured ``DataStreamWriter`` with its checkpoint.
    ``trigger`` defaults to processing what is available, then stopping."""
    trig = trigger if trigger is not None else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trig).start()

"""Web archives: a deterministic WARC writer on any file system Spark can write, and a reader."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import broadcast_if_small, settled

#: Records summed up by one task when files are laid out.
_CHUNK_RECORDS = 100_000
#: Files that are given their names at the same time.
_RENAMES = 32
#: Input of one gzip member. Its size takes the member's last four bytes, low
#: byte first, so below 16 MiB every member ends in a zero byte.
_MEMBER_BYTES = 8 << 20
_READ_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, intact boolean, payload binary"


def write_warc(
    pages: DataFrame, folder: str, roll_bytes: int = 64 << 20, revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z"
) -> str:
    """Write a WARC record for each page to folder and return the manifest's path.

    pages: page_id, url and html; other columns are ignored. Records are sorted
    by page_id, and a new file begins after roll_bytes of compressed records.
    Of pages with equal payloads of at least revisit_bytes bytes, that with the
    largest page_id is a response record, and the others revisit it. Null html
    is an empty payload, a null url an empty one. Rows without page_id are left
    out, and of rows that repeat a page_id one is written.

    The files first get temporary names. They take their own once all are
    complete, and the manifest that lists them comes last: a folder without
    one is not an archive. The same pages give the same files.
    """
    spark = pages.sparkSession
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    digests = settled(rows.select("page_id", F.unhex(F.sha1("payload")).alias("sha1"), F.octet_length("payload").alias("bytes")))
    if digests.groupBy("page_id").count().where("count > 1").take(1):
        rows = rows.groupBy("page_id").agg(F.min(F.struct("payload", "url")).alias("row")).select("page_id", "row.*")
        digests = settled(rows.select("page_id", F.unhex(F.sha1("payload")).alias("sha1"), F.octet_length("payload").alias("bytes")))
    # Payloads stay where they are: only the few revisits are sent to them.
    large = digests.where(F.col("bytes") >= revisit_bytes)
    latest = large.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(latest, "sha1").where("page_id != refers_to").select("page_id", "refers_to")
    records = settled(
        rows.join(broadcast_if_small(revisits), "page_id", "left").withColumn("sha1", F.unhex(F.sha1("payload"))).select("page_id", "url", "payload", "sha1", "refers_to")
        .mapInArrow(_compressor(date), "page_id long, record binary")
    )
    # A file holds a range of ids. Where each begins follows from the sizes before it, summed up over chunks of
    # neighbouring records; where the chunks are cut makes no difference.
    sizes = settled(records.select("page_id", (F.octet_length("record") + F.lit(1).cast("long")).alias("size")))
    chunks = sizes.count() // _CHUNK_RECORDS + 1
    sizes = settled(sizes.repartitionByRange(chunks, "page_id").withColumn("chunk", F.spark_partition_id()))
    starts = sizes.groupBy("chunk").agg(F.sum("size").alias("bytes")).select(
        "chunk", F.coalesce(F.sum("bytes").over(Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start")
    )
    before = F.coalesce(F.sum("size").over(Window.partitionBy("chunk").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = (
        sizes.withColumn("before", before).join(F.broadcast(starts), "chunk")
        .groupBy(F.floor((F.col("start") + F.col("before")) / roll_bytes).alias("at"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("records"), F.sum("size").alias("bytes")).orderBy("at").collect()
    )
    temporary = f"{folder}/_writing-{uuid.uuid4().hex}"
    # The writer ends each record with a separator: the zero byte that the record lacks.
    (
        records.select("page_id", "record", _file_of([x["first"] for x in files])("page_id").alias("file"))
        .repartitionById(max(1, len(files)), "file").sortWithinPartitions("file", "page_id")
        .select("file", F.col("record").cast("string")).write.partitionBy("file").option("lineSep", "\0").text(temporary)
    )
    return _publish(spark, temporary, folder, files)


def _file_of(first: list[int]):
    """The number of the file that holds a page, by the first page of each file: one number per roll_bytes of records."""
    starts = np.array(first, dtype=np.int64)

    @F.arrow_udf("int")
    def number(page_id: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, page_id.to_numpy(zero_copy_only=False), "right") - 1, pa.int32())

    return number


def _publish(spark: SparkSession, temporary: str, folder: str, files: list) -> str:
    """Give the files their names, then the manifest."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    store = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def publish(number: int) -> dict:
        written = [x.getPath() for x in store.listStatus(path(f"{temporary}/file={number}")) if x.getPath().getName().startswith("part-")]
        name = f"pages-{number:06d}.warc.gz"
        if len(written) != 1 or not store.rename(written[0], path(f"{folder}/{name}")):
            raise OSError(f"cannot publish {folder}/{name}")
        return {"file": name, "records": files[number]["records"], "bytes": files[number]["bytes"]}

    with ThreadPoolExecutor(_RENAMES) as pool:
        listed = list(pool.map(publish, range(len(files))))
    manifest = path(f"{temporary}/manifest.json")
    out = store.create(manifest)
    out.write(bytearray(json.dumps(listed, indent=1).encode()))
    out.close()
    final = f"{folder}/manifest.json"
    if not store.rename(manifest, path(final)):
        raise OSError(f"cannot publish {final}")
    store.delete(path(temporary), True)
    return final


def _compressor(date: str):
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [_record(date, **row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(made, pa.binary())], names=["page_id", "record"])

    return records


def _record(date: str, page_id: int, url: str, payload: bytes, sha1: bytes, refers_to: int | None) -> bytes:
    """A gzipped WARC record without its last byte, which is zero."""
    digest = base64.b32encode(sha1).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind, link = "response", ""
    if refers_to is not None:
        kind, link, payload = "revisit", (
            f"WARC-Refers-To: <urn:page:{refers_to}>\r\n"
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
        ), b""
    target = "".join(url.split())
    head = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{page_id}>\r\nWARC-Date: {date}\r\nWARC-Target-URI: {target}\r\n{link}"
        f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: {len(http) + len(payload)}\r\n\r\n"
    )
    whole, members = b"".join((head.encode(), http, payload, b"\r\n\r\n")), []
    for at in range(0, len(whole), _MEMBER_BYTES):
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        members += [pack.compress(whole[at:at + _MEMBER_BYTES]), pack.flush()]
    return b"".join(members)[:-1]


def read_warc(spark: SparkSession, manifest: str) -> DataFrame:
    """The records of an archive: page_id, url, payload_bytes, payload_digest, record_type, refers_to, intact and payload.

    payload_bytes and payload_digest are those of the full payload, in revisit
    records too; their payload is null. intact tells whether a payload has its
    digest. Each file is read whole by one task.
    """
    folder = manifest.rpartition("/")[0]
    files = [x["file"] for x in json.loads(spark.read.text(manifest, wholetext=True).first()[0])]
    if not files:
        return spark.createDataFrame([], _READ_SCHEMA)
    return spark.read.format("binaryFile").load([f"{folder}/{x}" for x in files]).select("content").mapInArrow(_parse_files, _READ_SCHEMA)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("intact", pa.bool_()), ("payload", pa.binary()),
    ])
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for row in _parse(content.as_buffer()):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size > _MEMBER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def _parse(content: pa.Buffer) -> Iterator[dict]:
    left, at, data = memoryview(content), 0, b""
    while at < len(left):
        unpack = zlib.decompressobj(31)
        # Members are found one by one: what follows one is left unused.
        step = 1 << 16
        while not unpack.eof:
            piece = left[at:at + step]
            if not len(piece):
                raise ValueError("the archive ends within a record")
            data += unpack.decompress(piece)
            at += len(piece) - len(unpack.unused_data)
        head, _, block = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        length = int(fields["Content-Length"])
        if len(block) < length + 4:
            continue
        http, _, payload = block[:length].partition(b"\r\n\r\n")
        digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
        page = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">"))
        yield {
            "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": int(http.rpartition(b": ")[2]),
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To") if revisit else None,
            "intact": None if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest, "payload": None if revisit else payload,
        }
        data = b""

"""WARC archives as a Spark data source, and archives of web pages that store equal payloads once.

``spark.read.format("warc").load(folder)`` plans small files together, takes
equality filters on the header columns into the reader, parses a record's
headers first and passes over the payload of records that no filter wants.
Writing gives one gzip file for each task, a member for each record. Only
files that the committed write lists are read, so tasks that were lost or ran
twice leave no records behind.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from contrail.llm.tables import read_columns, written
from contrail.session import fresh_dir

#: Header of each column. The last is an extension: a revisit's payload length.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} {'long' if c == 'payload_length' else 'string'}" for c in HEADERS) + ", payload binary"
ARROW_SCHEMA = pa.schema([(c, pa.int64() if c == "payload_length" else pa.string()) for c in HEADERS] + [("payload", pa.binary())])
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMMITTED = "_committed-"
#: Bytes of files that one task reads, and of payload in one batch of rows.
PARTITION_BYTES, BATCH_BYTES = 32 << 20, 4 << 20
#: Equal payloads of at least this many bytes are stored once.
MIN_SHARED_BYTES = 1000


def encode_record(row: dict) -> bytes:
    """One record: WARC headers, HTTP headers, and the payload unless it is a revisit."""
    payload = (row["payload"] or b"") if row["record_type"] != "revisit" else b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if row.get(column) is not None:
            lines.append(f"{header}: {str(row[column]).replace('\r', '%0D').replace('\n', '%0A')}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}", "", ""]
    return "\r\n".join(lines).encode() + http + payload + b"\r\n\r\n"


def _pass_over(stream: io.BufferedIOBase, n: int) -> None:
    """Move past n bytes without keeping them."""
    while n > 0:
        n -= len(stream.read(min(n, 1 << 16)) or b" " * n)


def decode_records(stream: io.BufferedIOBase, wanted: dict[str, set]) -> Iterator[dict]:
    """Records whose header columns have the wanted values; other payloads are not decoded."""
    names = {header.lower(): column for column, header in HEADERS.items()}
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        row, length = dict.fromkeys(ARROW_SCHEMA.names), 0
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            if name.lower() == "content-length":
                length = int(value)
            elif column := names.get(name.lower()):
                row[column] = value.strip()
        row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else None
        if any(row[column] not in values for column, values in wanted.items()):
            _pass_over(stream, length)
            continue
        if row["record_type"] == "revisit":
            _pass_over(stream, length)
        else:
            block = stream.read(length)
            row["payload"] = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
        yield row


@dataclass
class Files(InputPartition):
    """Files that one task reads."""

    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    """A file that a task has finished."""

    name: str


class WarcReader(DataSourceReader):
    """Reads the committed archives of a folder."""

    def __init__(self, path: str):
        self.path, self.wanted = path, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is not None and f.attribute[0] in HEADERS:
                column = f.attribute[0]
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[Files]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = {i.base_name: i for i in files.get_file_info(fs.FileSelector(root)) if i.is_file}
        lists = [i for name, i in found.items() if name.startswith(COMMITTED)]
        names = {n for i in lists for n in json.loads(files.open_input_stream(i.path).read())} if lists else set(found)
        groups, size = [Files([])], 0
        for info in (found[n] for n in sorted(names) if n.endswith((".warc", ".warc.gz"))):
            if groups[-1].paths and size + info.size > PARTITION_BYTES:
                groups.append(Files([]))
                size = 0
            groups[-1].paths.append(info.path)
            size += info.size
        return groups

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            raw = io.BufferedReader(files.open_input_file(path))
            stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
            rows, size = [], 0
            for row in decode_records(stream, self.wanted):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive for each task."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    row = {"date": now} | {k: v for k, v in batch.slice(i, 1).to_pylist()[0].items() if v is not None}
                    out.write(gzip.compress(encode_record(row | {"payload": row.get("payload")}), 5))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{COMMITTED}{uuid.uuid4().hex}") as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())


class WarcSource(DataSource):
    """The format ``warc``: a folder of archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: use mode 'append'")
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format known to the session, with filters taken into the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame) -> DataFrame:
    """The WARC record of every row of ``pages(page_id, url, html)``.

    Of equal payloads of at least MIN_SHARED_BYTES the one with the largest
    page_id is a response and the others revisit it. Rows that repeat this
    page_id are responses too. Null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    long_ones = rows.filter(F.length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
    shared = long_ones.agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    rows = rows.join(written(shared, "shared_payloads"), "digest", "left")
    revisits = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    return rows.select(
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        name(F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("date"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"), F.when(revisits, name(F.col("first_id"))).alias("refers_to"),
        F.length("payload").cast("long").alias("payload_length"), F.when(~revisits, F.col("payload")).alias("payload"),
    )


def archived_pages(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of records read back; a response's payload is measured anew."""
    page = lambda column: F.nullif(F.regexp_extract(column, r"^<urn:page:(-?\d*)>$", 1), F.lit("")).cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to archives in the shared folder and read them back."""
    register_warc(spark)
    folder = fresh_dir(spark, "warc")
    page_records(read_columns(spark, root, "pages", "page_id", "url", "html")).write.format("warc").mode("append").save(folder)
    return archived_pages(spark.read.format("warc").load(folder))

"""Web archives in the WARC format: written by Spark, read through a Python data source.

Repeated payloads are stored once. The record of the smallest page id holds the payload, and
the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from feedloom.llm.tables import staged, table
from feedloom.session import run_folder

SCHEMA = "record_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"
_HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "refers_to": "warc-refers-to", "target_uri": "warc-target-uri", "payload_digest": "warc-payload-digest"}
_BATCH_RECORDS, _BATCH_BYTES = 4096, 16 << 20


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """Reads a file per partition. Headers come first: a record that a pushed filter refuses, or
    whose payload no column asks for, is passed over without decoding its content."""

    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self.schema = schema
        self.path = options["path"]
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                name = f.attribute[0]
                self.wanted[name] = self.wanted[name] & values if name in self.wanted else values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.path)
        names = [f.path for f in store.get_file_info(fs.FileSelector(root, recursive=True)) if f.is_file]
        return [ArchiveFile(n) for n in sorted(names) if n.rsplit("/", 1)[-1][0] not in "._"]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        columns = self.schema.fieldNames()
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, types.get(c, pa.string())) for c in columns])
        with store.open_input_stream(partition.path, compression=None) as raw:
            stream = io.BufferedReader(raw, 1 << 20)
            if partition.path.endswith(".gz"):
                stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
            rows, held = [], 0
            for record in self._records(stream, "payload" in columns):
                rows.append({c: record.get(c) for c in columns})
                held += len(record.get("payload") or b"")
                if len(rows) == _BATCH_RECORDS or held > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, stream: io.BufferedReader, with_payload: bool) -> Iterator[dict]:
        while version := stream.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"{self.path}: a record starts with {version[:40]!r}")
            headers, _ = _header_lines(stream)
            length = int(headers["content-length"])
            record = {c: headers.get(h) for c, h in _HEADERS.items()}
            record["payload_digest"] = (record["payload_digest"] or "").removeprefix("sha1:") or None
            if all(record[c] in values for c, values in self.wanted.items()):
                if headers.get("content-type", "").startswith("application/http") and length:
                    status = stream.readline()
                    http, used = _header_lines(stream)
                    length -= len(status) + used
                    # Chunked responses don't name their length.
                    record["payload_bytes"] = int(http.get("content-length", length))
                else:
                    record["payload_bytes"] = length
                if with_payload and record["record_type"] != "revisit":
                    record["payload"], length = stream.read(length), 0
                yield record
            _skip(stream, length)


def _header_lines(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    headers, used = {}, 0
    while line := stream.readline():
        used += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers, used


def _skip(stream: io.BufferedReader, length: int) -> None:
    while length > 0 and (part := stream.read(min(length, 1 << 20))):
        length -= len(part)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; name fewer columns with ``schema`` to read less."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)


_STATUS = b"HTTP/1.1 200 OK\r\n"


def read_archives(spark: SparkSession, folder: str, schema: str = SCHEMA) -> DataFrame:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(schema).load(folder)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32: five hexadecimal digits make four of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record per page (page_id, url, html) to gzipped archives in ``folder``.

    Payloads of ``least_bytes`` or more are stored once. NULL html is an empty payload, a NULL
    url gives no target, and pages that share the smallest id of a payload all hold it. Spark's
    text writer commits the files, so a lost task leaves no partial archive.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = staged(
        pages.filter(F.octet_length(payload) >= least_bytes).select("page_id", payload_digest(payload).alias("digest")),
        "payload-digests",
    )
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).filter("n > 1")
    revisits = staged(
        digests.join(first, "digest").filter("page_id > first_page").select(F.col("page_id").alias("again"), "first_page").distinct(),
        "payload-revisits",
    )
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    again = F.col("first_page").isNotNull()
    end = "\r\n"
    http = F.concat(
        F.lit(_STATUS.decode() + "Content-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(payload).cast("string"), F.lit(end + end),
    )
    body = F.when(again, F.lit("")).otherwise(F.coalesce("html", F.lit("")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), F.coalesce(urn("page_id"), F.lit("<urn:page:>")),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        F.when(again, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            urn("first_page"),
        )).otherwise(F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), payload_digest(payload),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        (F.octet_length("http") + F.octet_length(body)).cast("string"),
        F.lit(end + end), F.col("http"), body, F.lit("\r\n\r"),
    )
    # The writer ends each record with the last line feed.
    (
        pages.join(revisits, pages.page_id == revisits.again, "left")
        .withColumn("http", http)
        .select(record.alias("value"))
        .write.option("compression", "gzip").text(folder)
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    archives = run_folder(spark, "archives")
    write_archives(table(spark, folder, "pages").select("page_id", "url", "html"), archives)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(.*)>$", 1).try_cast("long")
    columns = "record_type string, record_id string, refers_to string, payload_digest string, payload_bytes long"
    return read_archives(spark, archives, columns).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )

"""Removes passages of 100 bytes or more that occur earlier in the corpus.

The suffixes of all texts are grouped by bucket-pointer refinement. Suffixes start in the
bucket of their first q bytes. A longer prefix is told apart by the identifiers of two buckets
that are already known, its own and that of a later offset, so each refinement reuses the last
one and doubles the compared length.

Sorting every suffix of a large corpus would cost far more than the texts themselves, and most
suffixes are alone in their bucket. So a few suffixes speak for their neighbours: in every
window of 100 bytes the leftmost one with the smallest q-byte bucket. Equal windows choose the
same suffix, and the consecutive windows that chose it form a run.

1. Runs are grouped by bucket, then by the bytes that they span. A run that occurred earlier is
   a repeat as a whole.
2. Only where a bucket holds different runs, at the ends of copied passages, are their windows
   refined one by one to 100 bytes and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.hashing import Text, mix
from feedloom.llm.tables import staged, table

LENGTH = 100
BUCKET_BYTES = 32
NO_ID = (1 << 63) - 1

_SPOT = pa.struct([("doc", pa.int64()), ("start", pa.int32())])
_ROWS = "bucket long, content long, doc long, start int, windows int, again array<struct<doc: long, start: int>>"


def _bytes(text: str | None) -> Text:
    return Text(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8))


def buckets(text: Text) -> np.ndarray:
    """Bucket of every suffix by its first ``BUCKET_BYTES`` bytes."""
    starts = np.arange(max(0, len(text.data) - BUCKET_BYTES + 1))
    return text.hashes(starts, starts + BUCKET_BYTES)


def refine(known: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of longer prefixes: a suffix's own bucket with the one at a later offset."""
    return mix(known[: len(known) - offset] * np.uint64(3) + mix(known[offset:]))


def window_buckets(known: np.ndarray) -> np.ndarray:
    """Buckets of all windows of ``LENGTH`` bytes, refined from those of ``BUCKET_BYTES``."""
    length = BUCKET_BYTES
    while length < LENGTH:
        offset = min(length, LENGTH - length)
        known, length = refine(known, offset), length + offset
    return known


def runs(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, content, first window and number of windows of every run of a text."""
    windows = len(text.data) - LENGTH + 1
    if windows <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    bucket = buckets(text)
    least, chosen, span, width = bucket, np.arange(len(bucket), dtype=np.int32), 1, LENGTH - BUCKET_BYTES + 1
    while span < width:
        step = min(span, width - span)
        later = least[step:] < least[:-step]
        least, chosen = np.where(later, least[step:], least[:-step]), np.where(later, chosen[step:], chosen[:-step])
        span += step
    first = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1])
    end = np.append(first[1:], windows)
    return bucket[chosen[first]], text.hashes(first, end + LENGTH - 1), first, end - first


def _gather(rows: list[tuple], batch_columns: list[str]) -> pa.RecordBatch:
    """Rows of a batch, one for each content: its earliest place, and the others as a list."""
    bucket, content, doc, start, windows = (np.concatenate(c) for c in zip(*rows))
    order = np.lexsort((start, doc, content, bucket))
    bucket, content, doc, start, windows = (c[order] for c in (bucket, content, doc, start, windows))
    is_first = np.ones(len(content), bool)
    is_first[1:] = (content[1:] != content[:-1]) | (bucket[1:] != bucket[:-1])
    first = np.flatnonzero(is_first)
    others = np.append(first, len(content)) - np.arange(len(first) + 1)
    again = pa.StructArray.from_arrays([pa.array(doc[~is_first]), pa.array(start[~is_first].astype(np.int32))], fields=list(_SPOT))
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[first].view(np.int64)), pa.array(content[first].view(np.int64)), pa.array(doc[first]),
         pa.array(start[first].astype(np.int32)), pa.array(windows[first].astype(np.int32)),
         pa.ListArray.from_arrays(pa.array(others.astype(np.int32)), again)],
        batch_columns,
    )


_NAMES = ["bucket", "content", "doc", "start", "windows", "again"]


def _list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"].to_pylist()):
            bucket, content, first, count = runs(_bytes(text))
            rows.append((bucket, content, np.full(len(first), doc, np.int64), first, count))
        if rows:
            yield _gather(rows, _NAMES)


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, ends in zip(batch["doc"].to_pylist(), batch["text"].to_pylist(), batch["ends"].to_pylist()):
            known = window_buckets(buckets(_bytes(text)))
            at = np.concatenate([np.arange(e["start"], e["start"] + e["windows"]) for e in ends])
            at = np.unique(at[at < len(known)])
            rows.append((np.zeros(len(at), np.uint64), known[at], np.full(len(at), doc, np.int64), at, np.ones(len(at), np.int64)))
        if rows:
            yield _gather(rows, _NAMES)


def _repeats(rows: DataFrame, by_bucket: bool) -> DataFrame:
    """Mark the rows whose content occurred earlier, and the buckets of several contents.

    Fully refined rows have no bucket besides their content and are dealt out by that alone.

    Each task has already reduced its rows to one per content, so even a passage that every
    document holds brings few rows together. Contents that occur once are left out.
    """
    of_content = Window.partitionBy(*["bucket"] * by_bucket, "content").orderBy("doc", "start")
    of_bucket = Window.partitionBy("bucket")
    mixed = F.min("content").over(of_bucket) != F.max("content").over(of_bucket) if by_bucket else F.lit(False)
    return (
        rows.withColumn("earliest", F.first(F.struct("doc", "start")).over(of_content))
        .withColumn("mixed", mixed)
        .withColumn("repeat", F.struct("doc", "start") > F.col("earliest"))
        .filter("mixed or repeat or size(again) > 0")
        .select("doc", "start", "windows", "again", "earliest", "mixed", "repeat")
    )


def _places(marked: DataFrame) -> DataFrame:
    """Repeated windows as (doc, start, windows), those that a task had set aside included."""
    own = marked.filter("repeat").select("doc", "start", "windows")
    aside = marked.select("windows", "earliest", F.explode("again").alias("a")).filter("a > earliest")
    return own.unionByName(aside.select("a.doc", "a.start", "windows"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, places in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["places"].to_pylist()):
            data = (text or "").encode("utf-8", "surrogatepass")
            change = np.zeros(len(data) + 1, np.int64)
            if places:
                start = np.array([p["start"] for p in places])
                end = start + np.array([p["windows"] for p in places]) + LENGTH - 1
                inside = end <= len(data)
                np.add.at(change, start[inside], 1)
                np.add.at(change, end[inside], -1)
            removed = np.cumsum(change)[:-1] > 0
            spans = int(np.count_nonzero(removed[1:] & ~removed[:-1]) + (removed[:1].sum()))
            kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
            rows.append({"doc_id": doc, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": spans, "kept": kept})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", batch.schema.field("doc_id").type), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the bytes ``kept``.

    Texts are taken as UTF-8, NULL as empty. Documents are in the order of their integer
    doc_id, NULL last; rows that share an id count as one document.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    texts = docs.select(order.alias("doc"), "text")
    marked = staged(_repeats(texts.mapInArrow(_list_runs, _ROWS), by_bucket=True), "passage-runs")
    ends = staged(
        marked.filter("mixed and not repeat").groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("ends")),
        "passage-ends",
    )
    windows = staged(_repeats(texts.join(ends, "doc").select("doc", "text", "ends").mapInArrow(_list_windows, _ROWS), by_bucket=False), "passage-windows")
    places = staged(
        _places(marked).unionByName(_places(windows)).groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("places")),
        "passage-places",
    )
    return docs.select("doc_id", "text").join(places, order == F.col("doc"), "left").select("doc_id", "text", "places").mapInArrow(
        _cut, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurred earlier, and the SHA-256 of what is left."""
    cut = remove_repeated_passages(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

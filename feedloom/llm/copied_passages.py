"""Removes passages of 20 words or more that occur earlier, by relative Lempel-Ziv parsing.

Every document is written as a sequence of factors: passages copied from earlier text, and the
words between them. The earlier text is the reference. It is cut into blocks, and the blocks are
indexed by their content.

1. In every window of 20 words the leftmost phrase with the smallest hash is its anchor. Windows
   that follow each other and share an anchor form a block. The choice depends on the words alone,
   so copied text is cut into the same blocks wherever it stands. A block that the index holds from
   earlier text is copied as a whole.
2. At the ends of a copied passage a block differs from the indexed one in some words. Such blocks
   have anchors in common with other content. Their windows are looked up one by one.
3. The parser then goes through each document and always takes the copy that reaches furthest.

Index and look-ups are shuffles by content. Tasks first merge equal content, so that a passage
which a third of all documents hold costs one row per batch. Anchors with several contents are
found by an aggregation and a join, neither of which gathers the blocks of an anchor in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.hashing import SPACED, Text, mix
from feedloom.llm.tables import staged, table

#: Words of the shortest passage that counts as copied.
LENGTH = 20
#: Words of a phrase that can be an anchor.
ANCHOR_WORDS = 5

_SPOT = pa.struct([("doc", pa.int64()), ("start", pa.int32())])
_BLOCKS = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("windows", pa.int32()), ("spots", pa.list_(_SPOT))])
_BLOCK_TYPES = "anchor long, content long, windows int, spots array<struct<doc: long, start: int>>"


class Words:
    """The words of a text and the hashes of all their sequences."""

    def __init__(self, text: str | None) -> None:
        self.data = (text or "").encode("utf-8", "surrogatepass")
        raw = np.frombuffer(self.data, np.uint8)
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = SPACED[raw]
        edges = np.flatnonzero(np.diff(inside))
        self.starts, self.ends = edges[::2], edges[1::2]

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def sums(self) -> np.ndarray:
        """Running sums over the hashes of the words."""
        words = Text(np.frombuffer(self.data, np.uint8)).hashes(self.starts, self.ends)
        return np.append(np.uint64(0), np.cumsum(words * _powers(len(words))[0][: len(words)]))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences [start, end), whatever stands between the words."""
        down = _powers(len(self) + 1)[1]
        return mix((self.sums[ends] - self.sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def without(self, factors: list[tuple[int, int, int, int]]) -> bytes:
        """The words outside the factors, parted by one space."""
        kept = np.ones(len(self), bool)
        for start, length, *_ in factors:
            kept[start : start + length] = False
        text = np.append(np.frombuffer(self.data, np.uint8), np.uint8(32))
        text[self.ends] = 32
        # +1 where a kept word begins, -1 behind the space that follows it.
        change = np.zeros(len(text) + 1, np.int8)
        change[self.starts[kept]] += 1
        change[self.ends[kept] + 1] -= 1
        return text[np.cumsum(change[:-1], dtype=np.int8) > 0].tobytes()[:-1]


_BASE = 0xD1342543DE82EF95
_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    if len(_tables[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            _tables[k] = np.full(max(n, 1 << 15), base, np.uint64)
            _tables[k][0] = 1
            np.multiply.accumulate(_tables[k], out=_tables[k])
    return _tables


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For every window the place of its anchor, and the hashes of the phrases at all places."""
    at = np.arange(max(0, len(words) - ANCHOR_WORDS + 1))
    phrases = words.hashes(at, at + ANCHOR_WORDS)
    least, place, span, width = phrases, at, 1, LENGTH - ANCHOR_WORDS + 1
    windows = max(0, len(words) - LENGTH + 1)
    while span < width and windows:
        step = min(span, width - span)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        span += step
    return place[:windows], phrases


def blocks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, content, first window and number of windows of every block of a text."""
    place, phrases = anchors(words)
    if not len(place):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    count = np.diff(np.append(first, len(place)))
    return phrases[place[first]], words.hashes(first, first + count + LENGTH - 1), first, count


def _merged(found: list[tuple]) -> pa.RecordBatch:
    """One row per content, with its places in order."""
    anchor, content, doc, start, windows = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((start, doc, content, anchor))
    anchor, content, doc, start, windows = (c[order] for c in (anchor, content, doc, start, windows))
    new = np.ones(len(content), bool)
    new[1:] = (content[1:] != content[:-1]) | (anchor[1:] != anchor[:-1])
    first = np.flatnonzero(new)
    spots = pa.StructArray.from_arrays([pa.array(doc), pa.array(start.astype(np.int32))], fields=list(_SPOT))
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor[first].view(np.int64)), pa.array(content[first].view(np.int64)), pa.array(windows[first].astype(np.int32)),
         pa.ListArray.from_arrays(pa.array(np.append(first, len(content)).astype(np.int32)), spots)],
        schema=_BLOCKS,
    )


def _list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"].to_pylist()):
            anchor, content, first, count = blocks(Words(text))
            found.append((anchor, content, np.full(len(first), doc, np.int64), first, count))
        if found:
            yield _merged(found)


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the listed blocks, each as a block by itself."""
    for batch in batches:
        found = []
        for doc, text, ends in zip(batch["doc"].to_pylist(), batch["text"].to_pylist(), batch["ends"].to_pylist()):
            words = Words(text)
            place, phrases = anchors(words)
            at = np.unique(np.concatenate([np.arange(e["start"], e["start"] + e["windows"]) for e in ends]))
            at = at[at < len(place)]
            found.append((phrases[place[at]], words.hashes(at, at + LENGTH), np.full(len(at), doc, np.int64), at, np.ones(len(at), np.int64)))
        if found:
            yield _merged(found)


def _copies(indexed: DataFrame) -> DataFrame:
    """Places whose content stands earlier in the corpus, with the place where it stands first."""
    same = Window.partitionBy("anchor", "content").orderBy("spot")
    known = indexed.withColumn("spot", F.col("spots")[0]).withColumn("source", F.first("spot").over(same))
    copied = known.filter("spot > source or size(spots) > 1")
    return copied.select("windows", "content", "source", F.explode("spots").alias("spot")).filter("spot > source").select(
        "spot.doc", "spot.start", "windows", "content", F.col("source.doc").alias("source_doc"), F.col("source.start").alias("source_start")
    )


def _ends(indexed: DataFrame) -> DataFrame:
    """The blocks of every document whose anchor has several contents, as lists by document.

    Only the first place of a content can hold windows that are not known to be copied.
    """
    first = indexed.filter("anchor is not null").groupBy("anchor", "content").agg(F.min(F.struct(F.col("spots")[0].alias("spot"), "windows")).alias("first"))
    # Counting the column itself keeps both uses of the table alike, so Spark computes it once.
    several = first.groupBy("anchor").agg(F.count("first").alias("contents")).filter("contents > 1").select("anchor")
    return first.join(several, "anchor").groupBy(F.col("first.spot.doc").alias("doc")).agg(
        F.collect_list(F.struct(F.col("first.spot.start").alias("start"), F.col("first.windows").alias("windows"))).alias("ends")
    )


def parse(words: Words, found: list[dict]) -> list[tuple[int, int, int, int]]:
    """Copied factors in order: first word, number of words, and document and first word of the source.

    From the end of the last factor on, the parser always takes the copy that reaches furthest.
    """
    if not found:
        return []
    start, windows, content, doc, source = (np.array(c) for c in zip(*(f.values() for f in found)))
    end = start + windows + LENGTH - 1
    held = np.flatnonzero(end <= len(words))
    # Rows that share an id may have different texts; a copy counts where its words really stand.
    held = held[words.hashes(start[held], end[held]).view(np.int64) == content[held]]
    held = held[np.argsort(start[held], kind="stable")].tolist()
    factors, at, i = [], 0, 0
    while i < len(held):
        at, best = max(at, int(start[held[i]])), held[i]
        while i < len(held) and start[held[i]] <= at:
            best, i = max(best, held[i], key=lambda k: end[k]), i + 1
        if end[best] > at:
            origin, size = int(source[best] + at - start[best]), int(end[best]) - at
            if factors and (at, int(doc[best]), origin) == (sum(factors[-1][:2]), factors[-1][2], factors[-1][3] + factors[-1][1]):
                factors[-1] = (factors[-1][0], factors[-1][1] + size, *factors[-1][2:])
            else:
                factors.append((at, size, int(doc[best]), origin))
            at += size
    return factors


_FACTOR = pa.struct([("start", pa.int32()), ("words", pa.int32()), ("source_doc", pa.int64()), ("source_start", pa.int32())])
_PARSED = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("factors", pa.list_(_FACTOR)), ("kept_text", pa.string())])
_PARSED_TYPES = "doc_id long, n_words long, factors array<struct<start: int, words: int, source_doc: long, source_start: int>>, kept_text string"


def _factorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, found in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["found"].to_pylist()):
            words = Words(text)
            factors = parse(words, found or [])
            named = [dict(zip(("start", "words", "source_doc", "source_start"), f)) for f in factors]
            rows.append({"doc_id": doc, "n_words": len(words), "factors": named, "kept_text": words.without(factors).decode("utf-8", "replace")})
        yield pa.RecordBatch.from_pylist(rows, _PARSED)


def _order(docs: DataFrame) -> Column:
    """Place of a document in the corpus: its id; NULL ids come last, each text for itself."""
    last = F.lit(1 << 62) + F.shiftright(F.xxhash64("text"), 2).bitwiseAND(F.lit((1 << 61) - 1))
    return F.coalesce(docs["doc_id"].cast("long"), last)


def remove_copied_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, copied ``factors`` and ``kept_text``, the other words.

    A factor has its first word, its length in words, and the document and word it is copied from
    (NULL ids stand as numbers of 2**62 and more). Words are parted by white space; NULL has none.
    Rows that share an id keep the passages that stand at the same place in each of them.
    """
    texts = docs.select(_order(docs).alias("doc"), "doc_id", "text")
    indexed = texts.select("doc", "text").mapInArrow(_list_blocks, _BLOCK_TYPES)
    ends = staged(_ends(indexed), "passage-ends")
    copies = staged(_copies(indexed), "copied-blocks")
    windows = texts.select("doc", "text").join(ends, "doc").mapInArrow(_list_windows, _BLOCK_TYPES)
    copies = copies.unionByName(staged(_copies(windows), "copied-windows"))
    found = copies.groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "content", "source_doc", "source_start")).alias("found"))
    return texts.join(staged(found, "copies"), "doc", "left").select(
        F.col("doc_id").cast("long"), "text", "found"
    ).mapInArrow(_factorize, _PARSED_TYPES)


def documents_without_copies(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are copied from earlier ones, and the SHA-256 of the others."""
    parsed = remove_copied_passages(table(spark, folder, "documents"))
    removed = F.aggregate("factors", F.lit(0).cast("long"), lambda n, f: n + f["words"])
    return parsed.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))

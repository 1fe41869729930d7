"""Finds benchmark passages in documents by a prefix-filtered join on word shingles.

A benchmark item is cut into windows of ten words, and a document is hit wherever a whole
window occurs in it. A window can only occur where all its shingles do, so it is enough to look
up the rarest one: shingles are ordered by their frequency in the corpus, and the first in that
order is the window's prefix. Positions then bound where the window would lie, and its words
are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.hashing import shingles, word_bytes, words
from feedloom.llm.tables import staged, table

WINDOW = 10
SHINGLE = 5
#: Digits, letters and everything beyond ASCII belong to words; A-Z are in lower case by then.
_TERM = word_bytes(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
#: Slots of the lookup table that tells documents which shingles occur in the benchmark.
SLOT_BITS = 22

_SHINGLE = "struct<shingle: long, position: int>"


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item: its words, their number, and its shingles with offsets."""
    for batch in batches:
        rows = []
        for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
            parsed, starts, ends = words(text, _TERM)
            hashes, data = parsed.hashes(starts, ends), parsed.data.tobytes()
            terms = [data[a:b].decode("utf-8", "replace") for a, b in zip(starts, ends)]
            size = min(WINDOW, len(terms))
            grams = shingles(hashes, min(SHINGLE, size)).view(np.int64).tolist()
            for i in range(len(terms) - size + 1 if size else 0):
                own = grams[i : i + size - min(SHINGLE, size) + 1]
                rows.append({"item_id": item, "window": " ".join(terms[i : i + size]), "n_terms": size,
                             "shingles": [{"shingle": g, "position": k} for k, g in enumerate(own)]})
        yield pa.RecordBatch.from_pylist(
            rows,
            pa.schema([("item_id", pa.string()), ("window", pa.string()), ("n_terms", pa.int32()),
                       ("shingles", pa.list_(pa.struct([("shingle", pa.int64()), ("position", pa.int32())])))]),
        )


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows with the ids of all items that hold them."""
    return (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .mapInArrow(_windows, f"item_id string, window string, n_terms int, shingles array<{_SHINGLE}>")
        .groupBy("window")
        .agg(F.first("n_terms").alias("n_terms"), F.first("shingles").alias("shingles"), F.collect_set("item_id").alias("items"))
    )


def _spots(docs: DataFrame, slots: np.ndarray, sizes: list[int]) -> DataFrame:
    """One row per document: its number of words, and the shingles that may be the benchmark's.

    Each comes with the words around it, as far as a window can reach.
    """
    known = docs.sparkSession.sparkContext.broadcast(slots)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spot = pa.struct([("shingle", pa.int64()), ("position", pa.int32()), ("lead", pa.int32()), ("terms", pa.list_(pa.string()))])
        for batch in batches:
            counts, spots = [], []
            for text in batch["text"].to_pylist():
                parsed, starts, ends = words(text, _TERM)
                hashes, own = parsed.hashes(starts, ends), []
                for size in sizes:
                    grams = shingles(hashes, size)
                    for i in np.flatnonzero(known.value[grams >> np.uint64(64 - SLOT_BITS)]).tolist():
                        reach = WINDOW - SHINGLE if size == SHINGLE else 0
                        low, high = max(0, i - reach), min(len(starts), i + size + reach)
                        terms = [parsed.data[starts[k] : ends[k]].tobytes().decode("utf-8", "replace") for k in range(low, high)]
                        own.append({"shingle": int(grams[i].view(np.int64)), "position": i, "lead": i - low, "terms": terms})
                counts.append(len(starts))
                spots.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(counts, pa.int64()), pa.array(spots, pa.list_(spot))],
                ["doc_id", "text_key", "n_words", "spots"],
            )

    spot = "struct<shingle: long, position: int, lead: int, terms: array<string>>"
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        find, f"doc_id {dict(docs.dtypes)['doc_id']}, text_key long, n_words long, spots array<{spot}>"
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key, n_words, n_hit and the sorted ids of found items.

    Items of fewer than ten words are one window; items and documents without words match
    nothing. Rows that share doc_id and text share their result. The benchmark may be of any
    size: documents filter their shingles by a table of fixed size, and what passes is joined.
    """
    windows = staged(benchmark_windows(benchmark), "benchmark-windows")
    grams = windows.select("window", "n_terms", "items", F.inline("shingles"))
    used = grams.select(F.shiftrightunsigned("shingle", 64 - SLOT_BITS).alias("slot")).distinct().toPandas()["slot"]
    slots = np.zeros(1 << SLOT_BITS, bool)
    slots[used.to_numpy(np.int64)] = True
    sizes = sorted(r[0] for r in windows.select(F.least("n_terms", F.lit(SHINGLE))).distinct().collect())

    found = staged(_spots(docs, slots, sizes), "benchmark-spots")
    spots = found.select("doc_id", "text_key", F.inline("spots"))
    frequency = spots.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest = Window.partitionBy("window").orderBy(F.coalesce("frequency", F.lit(0)), "shingle", "offset")
    prefixes = (
        grams.withColumnRenamed("position", "offset")
        .join(frequency, "shingle", "left")
        .withColumn("rank", F.row_number().over(rarest))
        .filter("rank = 1")
        .select("shingle", "offset", "window", "n_terms", "items")
    )
    hits = (
        spots.join(prefixes, "shingle")
        .filter("lead >= offset and lead - offset + n_terms <= size(terms)")
        .filter(F.array_join(F.slice("terms", F.col("lead") - F.col("offset") + 1, F.col("n_terms")), " ") == F.col("window"))
        .withColumn("start", F.col("position") - F.col("offset"))
        .groupBy("doc_id", "text_key")
        .agg(
            F.collect_set(F.struct("start", "n_terms")).alias("ranges"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("found_items"),
        )
        .select(
            F.col("doc_id").alias("hit_id"),
            F.col("text_key").alias("hit_key"),
            F.size(
                F.array_distinct(
                    F.flatten(F.transform("ranges", lambda r: F.sequence(r.start, r.start + r.n_terms - 1)))
                )
            ).cast("long").alias("n_hit"),
            "found_items",
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return found.join(hits, same, "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("found_items", F.array().cast("array<string>")).alias("items"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of any benchmark item, unchanged."""
    hit = staged(
        find_contamination(docs, benchmark).filter("n_hit > 0").select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")),
        "contaminated",
    )
    same = docs.doc_id.eqNullSafe(hit.hit_id) & (F.xxhash64(docs.text) == hit.hit_key)
    return docs.join(hit, same, "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(docs, table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

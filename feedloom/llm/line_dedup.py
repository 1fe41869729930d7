"""Removes lines that several documents share, batch after batch.

The keys of all lines seen so far lie in sorted runs. A new batch anti-joins those runs to
find its new keys, and adds them as a run of its own. When a level holds ``RUNS_PER_LEVEL``
runs, they are merged into one run of the next level, so the number of runs to read grows
with the logarithm of the number of batches. All steps are built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.tables import WORD, ascii_lower, let, staged, table

#: Shorter keys (in code points) are too common to mean a copied passage.
MIN_KEY_LENGTH = 10
RUNS_PER_LEVEL = 2
KEY = ["key_high", "key_low"]
NO_ID = (1 << 63) - 1


class LineRuns:
    """Levelled runs of 96-bit line keys, each a stored table sorted by key."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def keys(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, keys: DataFrame, level: int = 0) -> None:
        """Store new keys as a run and compact every level that is full."""
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(staged(keys.select(*KEY).sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            full, self.levels[level] = self.levels[level], []
            self.add(reduce(DataFrame.unionByName, full).repartition(*KEY), level + 1)


def _document_order(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(NO_ID))


def _line_keys(docs: DataFrame) -> DataFrame:
    """One row per line whose key is long enough: document, position and key hashes."""
    key = ascii_lower(F.btrim(F.col("line"), F.lit(" \t\n\x0b\f\r")))
    return (
        docs.select(
            _document_order(F.col("doc_id")).alias("line_doc"),
            F.xxhash64("text").alias("line_text"),
            F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("position", "line"),
        )
        .withColumn("line", key)
        .filter(F.char_length("line") >= MIN_KEY_LENGTH)
        .select("line_doc", "line_text", "position", F.xxhash64("line").alias(KEY[0]), F.hash("line").alias(KEY[1]))
    )


def drop_shared_lines(docs: DataFrame, runs: LineRuns) -> DataFrame:
    """Add ``line_counts`` (lines, dropped) and ``kept_text`` to a batch of documents.

    A line goes when an earlier batch holds its key or a document of smaller id in this batch
    does; documents of one id count as one. Batches must come in the order of doc_id. NULL text
    is one empty line, and a NULL doc_id comes last. ``runs`` learns the keys of the batch.
    Keys are counted before they are joined, and the joins leave hot keys to Spark's skew split.
    """
    lines = staged(_line_keys(docs), "line-keys")
    seen = lines.groupBy(*KEY).agg(F.min("line_doc").alias("first_doc"), F.max("line_doc").alias("last_doc"))
    known = runs.keys()
    if known is None:
        seen = seen.withColumn("is_new", F.lit(True))
    else:
        seen = seen.join(known.withColumn("old", F.lit(True)), KEY, "left").withColumn("is_new", F.col("old").isNull())
    seen = staged(seen.select(*KEY, "first_doc", "last_doc", "is_new"), "line-batch")
    runs.add(seen.filter("is_new"))

    shared = seen.filter("not is_new or first_doc < last_doc").select(*KEY, "first_doc", "is_new")
    dropped = (
        lines.join(shared, KEY)
        .filter("not is_new or line_doc > first_doc")
        .groupBy("line_doc", "line_text")
        .agg(F.collect_set("position").alias("dropped_lines"))
    )
    none = F.array().cast("array<int>")

    def kept(all_lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), F.coalesce("dropped_lines", none)
        )
        return F.array_join(F.transform(positions, lambda i: F.get(all_lines, i)), "\n")

    text = F.coalesce("text", F.lit(""))
    return (
        docs.join(
            dropped,
            (_document_order(docs.doc_id) == F.col("line_doc")) & (F.xxhash64(docs.text) == F.col("line_text")),
            "left",
        )
        .withColumn(
            "line_counts",
            F.struct(
                F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
                F.size(F.coalesce("dropped_lines", none)).cast("long").alias("n_dropped"),
            ),
        )
        .withColumn(
            "kept_text", F.when(F.col("dropped_lines").isNull(), text).otherwise(let(F.split(text, "\n"), kept))
        )
        .drop(*dropped.columns)
    )


def drop_shared_lines_in_batches(docs: DataFrame, batches: int = 3) -> DataFrame:
    """All documents cleaned in ``batches`` ranges of doc_id, as if they had arrived in turn."""
    cuts = docs.agg(
        F.percentile_approx(_document_order(F.col("doc_id")), [i / batches for i in range(1, batches)])
    ).first()[0]
    runs, parts, low = LineRuns(), [], None
    order = _document_order(F.col("doc_id"))
    for high in [*dict.fromkeys(cuts or []), None]:
        batch = docs if low is None else docs.filter(order > low)
        batch = batch if high is None else batch.filter(order <= high)
        parts.append(drop_shared_lines(batch, runs))
        low = high
    return reduce(DataFrame.unionByName, parts)


def remove_shared_lines(docs: DataFrame) -> DataFrame:
    """The documents without shared lines, with their own columns; those left without a word go."""
    cleaned = drop_shared_lines_in_batches(docs.select("doc_id", "text", F.struct("*").alias("document")))
    columns = [
        F.col("kept_text").alias(c) if c == "text"
        else F.char_length("kept_text").cast(dict(docs.dtypes)[c]).alias(c) if c == "n_chars"
        else F.col(f"document.{c}")
        for c in docs.columns
    ]
    return cleaned.filter(F.col("kept_text").rlike(WORD)).select(*columns)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the SHA-256 of the remaining text of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines_in_batches(docs).select(
        "doc_id", "line_counts.*", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )

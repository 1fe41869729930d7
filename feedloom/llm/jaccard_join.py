"""Groups documents whose sets of word shingles are similar, without losing a link.

Equal sets are one node. For the others the join is aware of sizes:

* Light sets list all subsets that a partner may share with them: two sets whose Jaccard
  similarity reaches the threshold have a common subset that lacks few elements of either.
* Heavy sets would have too many subsets. They are cut into parts by the hashes of their
  shingles. Every differing shingle spoils one part at most, so a similar pair shares one of the
  parts that come first in a common order, if those outnumber its differing shingles. Parts of
  many shingles come first, because unrelated sets hardly share them. Each part has an inverted
  list of the sets that hold it.

The boundary is the size where listing subsets costs more than scanning lists. Sets that meet
form clusters. Every set of a cluster is compared with the cluster's first one, which settles most
groups of near copies in one pass. Only the sets that are left are compared with the whole cluster,
in blocks of bounded size.

Joins by document or set are merge joins at every size. Stored ids and cluster numbers compress to a
few bytes a row, so Spark would take them for small tables and collect them in the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from functools import cache
from math import comb, exp, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.components import connected_components
from feedloom.llm.hashing import mix, shingles, words
from feedloom.llm.tables import staged, table

#: Reading an entry of an inverted list and comparing its set, over the cost of a subset.
LIST_COST = 4
#: Sizes of heavy sets fall into classes that grow by this factor; a class shares its parts.
CLASS_GROWTH = 1.5
#: Most documents and shingles of a block; a comparison holds two blocks.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1_000, 1_000_000
#: About how many sets of a cluster are compared with its first one in the same task.
SHARE_SETS = 100


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Distinct shingles of a text; a text of fewer words is one shingle, one without words none."""
    parsed, starts, ends = words(text)
    return np.unique(shingles(parsed.hashes(starts, ends), min(size, max(len(starts), 1))))


def _differing(size: int, percent: int) -> int:
    """Most elements that are in only one of two similar sets, the smaller or larger of this size."""
    return (size + size * 100 // percent) * (100 - percent) // (100 + percent)


@cache
def _parts(largest: int, percent: int) -> int:
    """Parts for a size class: so many that its sets fill more of them than a similar pair spoils."""
    parts = _differing(largest, percent) + 1
    while True:
        load = largest / parts
        filled, spread = parts * (1 - exp(-load)), sqrt(parts * exp(-load) * (1 - (1 + load) * exp(-load)))
        if filled - 3 * spread > _differing(largest, percent) or parts > 4 * largest:
            return parts
        parts += 1 + parts // 50


@cache
def boundary(percent: int) -> int:
    """The smallest size at which scanning lists is cheaper than listing subsets."""
    size = 1
    while sum(comb(size, k) for k in range((100 - percent) * size // 100 + 1)) <= LIST_COST * (_differing(size, percent) + 1):
        size += 1
    return size


def size_class(size: int, percent: int) -> tuple[int, int]:
    """Number of a heavy set's size class, and the largest size in it."""
    number = 0
    while size > _class_end(number, percent):
        number += 1
    return number, _class_end(number, percent)


@cache
def _class_end(number: int, percent: int) -> int:
    """The largest size in a class."""
    before = _class_end(number - 1, percent) if number else boundary(percent) - 1
    return int((before + 1) * CLASS_GROWTH)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two similar sets have one in common."""
    n, found = len(elements), []
    scrambled = mix(elements + np.uint64(0x51ED270B))
    if n < boundary(percent):
        total = scrambled.sum(dtype=np.uint64)
        found.append(mix(np.array([total])))
        for k in range(1, (100 - percent) * n // 100 + 1):
            left_out = [sum(int(scrambled[i]) for i in c) & ((1 << 64) - 1) for c in combinations(range(n), k)]
            found.append(mix(total - np.array(left_out, np.uint64)))
    largest_partner = n * 100 // percent
    if largest_partner >= boundary(percent):
        needed, scarce = _differing(n, percent) + 1, False
        first, last = (size_class(max(s, boundary(percent)), percent)[0] for s in (n, largest_partner))
        for number in range(first, last + 1):
            parts = _parts(_class_end(number, percent), percent)
            part = ((elements >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, part, scrambled)
            held = np.bincount(part, minlength=parts)
            filled = np.flatnonzero(held)
            keys = mix(sums[filled] + mix(filled.astype(np.uint64) + np.uint64((number + 1) << 32)))
            found.append(keys[np.lexsort((keys, -held[filled]))[:needed]])
            scarce |= len(filled) < needed
        if scarce:
            # Two sets that both fill too few parts may share none; they meet in single elements.
            found.append(mix(np.sort(scrambled)[: n - -(-n * percent // 100) + 1] + np.uint64(0x2545F491)))
    return np.unique(np.concatenate(found))


def _describe(size: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, lists = [], [], []
            for text in batch["text"].to_pylist():
                elements = shingle_set(text, size)
                counts.append(len(elements))
                keys.append(int(mix(elements).sum(dtype=np.uint64).view(np.int64)))
                lists.append(signatures(elements, percent).view(np.int64) if len(elements) else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(keys, pa.int64()), pa.array(lists, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "signatures"],
            )

    return describe


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the first one that it reaches over similar sets."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, element, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[element] > 1
    owner, element = owner[shared], (np.cumsum(uses > 1) - 1)[element[shared]]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    width = 4096
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        a, b = np.searchsorted(element, [low, low + width])
        held = np.zeros((n, min(width, int(element[-1]) + 1 - low)), np.float32)
        held[owner[a:b], element[a:b] - low] = 1
        common += held @ held.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    label = np.arange(n)
    while True:
        least = np.minimum(label, np.where(similar, label[None, :], n).min(axis=1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of the inverted lists: signature and set, one for each signature of a batch.

    Sets of the same batch that share a signature meet here, as rows with both sets, so a signature
    that very many sets hold sends one entry per batch.
    """
    for batch in batches:
        lists = batch["signatures"]
        signature = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        held = np.repeat(batch["set_key"].to_numpy(zero_copy_only=False), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        order = np.lexsort((held, signature))
        signature, held = signature[order], held[order]
        new = np.ones(len(signature), bool)
        new[1:] = signature[1:] != signature[:-1]
        first = held[np.flatnonzero(new)]
        met = np.unique(np.stack([held, first[np.cumsum(new) - 1]], axis=1)[~new], axis=0) if len(held) else np.zeros((0, 2), np.int64)
        met = met[met[:, 0] != met[:, 1]]
        # Sets that have met need no list; a key of their own keeps them apart.
        own = mix(met[:, 0].astype(np.uint64) + mix(met[:, 1].astype(np.uint64))).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(signature[new], own)), pa.array(np.append(first, met[:, 0])), pa.concat_arrays([pa.nulls(len(first), pa.int64()), pa.array(met[:, 1], pa.int64())])],
            ["signature", "a", "b"],
        )


def _compare_with_first(size: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar, last, first = [], None, None
            for text, first_text in zip(batch["text"].to_pylist(), batch["first_text"].to_pylist()):
                if first is None or first_text != last:
                    last, first = first_text, shingle_set(first_text, size)
                own = shingle_set(text, size)
                common = len(np.intersect1d(own, first, assume_unique=True))
                similar.append(100 * common >= percent * (len(own) + len(first) - common))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("a", "b", "component")), pa.array(similar, pa.bool_())], ["a", "b", "component", "similar"])

    return compare


def _compare(size: int, percent: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("a")
        first = linked([shingle_set(t, size) for t in rows["text"]], percent)
        ids = rows["a"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[first]})[first != np.arange(len(ids))]

    return compare


def _blocks(documents: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(documents / BLOCK_DOCUMENTS), F.ceil(shingles / BLOCK_SHINGLES))


def _links(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links a, b that connect all similar sets of every cluster.

    texts has component, a, n_shingles, text and shares, the number of parts into which a cluster is
    dealt. Each part gets its own copy of the cluster's first text, so a large cluster fills no task.
    """
    first = texts.groupBy("component").agg(F.min_by(F.struct("a", "text"), "a").alias("first"), F.max("shares").alias("shares"))
    first = first.select("component", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
    dealt = texts.withColumn("share", F.pmod(F.xxhash64("a"), "shares"))
    compared = staged(
        dealt.join(first.hint("merge"), ["component", "share"]).select("a", F.col("first.a").alias("b"), "component", "text", F.col("first.text").alias("first_text"))
        .mapInArrow(_compare_with_first(shingle_words, percent), "a long, b long, component long, similar boolean"),
        "compared-sets",
    )
    left = compared.filter("not similar").select("a", F.lit(True).alias("left")).distinct()
    members = texts.select("a", "component", "n_shingles").join(left.hint("merge"), "a", "left")
    apart = F.col("left").isNotNull()
    # Sets that are left form blocks, each of which meets every block of the whole cluster.
    blocks = members.groupBy("component").agg(
        _blocks(F.count_if(apart), F.sum(F.when(apart, F.col("n_shingles")))).alias("rows"),
        _blocks(F.count("*"), F.sum("n_shingles")).alias("columns"),
    ).filter("rows > 0")
    number = F.xxhash64("a")
    across = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), lambda i: F.struct(i.alias("i"), F.pmod(number, F.col("columns")).alias("j")))
    down = F.transform(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1), lambda j: F.struct(F.pmod(number, F.col("rows")).alias("i"), j.alias("j")))
    pairs = F.when(apart, F.array_distinct(F.concat(across, down))).otherwise(across)
    tasks = members.join(blocks, "component").select("a", "component", F.explode(pairs).alias("pair"))
    rest = texts.select("a", "text").join(staged(tasks, "cluster-blocks").hint("merge"), "a").groupBy("component", "pair")
    return compared.filter("similar and a <> b").select("a", "b").unionByName(rest.applyInPandas(_compare(shingle_words, percent), "a long, b long"))


def similar_groups(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents link when 100 * intersection >= percent * union of their shingle sets. NULL texts
    and texts without words link with nothing. ``doc_id`` is an integer; rows that share one are
    expected to be copies and share their group. NULL ids get a NULL group.
    """
    described = staged(
        docs.select("doc_id", "text").mapInArrow(
            _describe(shingle_words, percent), "doc_id long, n_shingles long, set_key long, signatures array<long>"
        ),
        "shingle-sets",
    )
    known = described.filter("n_shingles > 0 and doc_id is not null")
    entries = known.select("set_key", "signatures").mapInArrow(_meet, "signature long, a long, b long")
    least = F.min("a").over(Window.partitionBy("signature"))
    clusters = connected_components(entries.select("a", F.coalesce("b", least).alias("b")).filter("a <> b"))

    sets = known.groupBy("set_key").agg(F.min("doc_id").alias("a"), F.first("n_shingles").alias("n_shingles"))
    members = staged(clusters.join(sets.hint("merge"), F.col("node") == F.col("set_key")).select("a", "component", "n_shingles"), "clusters")
    large = members.groupBy("component").agg(F.ceil(F.count("*") / SHARE_SETS).alias("shares")).filter("shares > 1")
    members = members.join(large, "component", "left").fillna(1, ["shares"])
    texts = docs.select(F.col("doc_id").cast("long").alias("a"), "text").join(members.hint("merge"), "a").dropDuplicates(["a"])
    groups = connected_components(_links(staged(texts, "cluster-texts"), shingle_words, percent))
    groups = sets.join(groups.hint("merge"), F.col("a") == F.col("node"), "left").select("set_key", F.coalesce("component", "a").alias("component"))
    return described.join(groups.hint("merge"), "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the smallest doc_id stays, unchanged."""
    copies = staged(
        similar_groups(docs, shingle_words, percent).filter("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")),
        "near-copies",
    ).distinct()  # Spark then knows their real size and broadcasts them only if they are few
    return docs.join(copies, docs.doc_id == copies.copy_id, "left_anti")


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return similar_groups(table(spark, folder, "documents"), shingle_words=3, percent=90)

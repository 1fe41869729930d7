"""Mixes sources to target weights by balanced sampling.

Every document gets an expected number of copies: the target of its source over the size of
its source. Whole copies are taken at once; the fractions are inclusion probabilities, which
the cube method moves to 0 or 1. Each move is along a direction that changes neither the sum of
the probabilities nor their sum weighted by size, so documents and words stay on target.
Blocks of documents move independently; the few probabilities that a block leaves undecided
meet in the next, much smaller level. What remains of a source in the end is one small landing
problem, where only the word total is held.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.tables import WORD, staged, table

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
#: Size of the mix over the size of the corpus.
TOTAL = 1.5
#: No source and no document is used more often than this.
MOST_REPEATS = 2.0
#: Documents whose probabilities move together in one task.
BLOCK = 5_000
_NEAR = 1e-9


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source: source_size and target.

    Sources in order of code point (NULL last) take the weights in turn. A source that would
    need more than ``MOST_REPEATS`` times its size gets just that; its excess goes to the others
    by weight. The level at which this settles is found with running sums over the sources.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # Sources reach their limit in order of limit over weight.
    by_limit = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    most = MOST_REPEATS * F.col("source_size")
    level = F.col("words_left") / F.col("weight_left")
    return (
        by_source.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(SOURCE_WEIGHTS)))
        .withColumn("fills_at", most / F.col("weight"))
        .withColumn("place", F.row_number().over(by_limit))
        .withColumn(
            "words_left",
            TOTAL * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0)),
        )
        .withColumn(
            "weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        )
        .withColumn("level", F.min(F.when(level <= F.col("fills_at"), F.struct("place", level.alias("value")))).over(everything))
        .select(
            "source",
            "source_size",
            F.least(most, F.coalesce("level.value", "fills_at") * F.col("weight")).alias("target"),
        )
    )


def move_to_corners(p: np.ndarray, sizes: np.ndarray, random: np.random.Generator, land: bool) -> np.ndarray:
    """Flight phase over one block: probabilities become 0 or 1 but for two at most.

    Three undecided documents leave one direction in which both totals stay; a random step
    along it, fair to every probability, decides at least one of them. With ``land``, nothing
    stays undecided: the small documents wait, the last large ones are drawn, what this shifts
    is spread over the small ones, and those move in pairs that hold the word total.
    """
    p, sizes = p.astype(float).tolist(), sizes.astype(float).tolist()
    draws = iter(random.random(2 * len(p) + 8).tolist())
    held: list[int] = []

    def settle(i: int, value: float) -> None:
        p[i] = 0.0 if value < _NEAR else 1.0 if value > 1 - _NEAR else value

    def step(direction: list[float]) -> None:
        up = min((1 - p[i]) / d if d > 0 else p[i] / -d for i, d in zip(held, direction) if d)
        down = min(p[i] / d if d > 0 else (1 - p[i]) / -d for i, d in zip(held, direction) if d)
        move = up if next(draws) * (up + down) < down else -down
        for i, d in zip(held, direction):
            settle(i, p[i] + move * d)
        held[:] = [i for i in held if 0.0 < p[i] < 1.0]

    order = sorted((i for i in range(len(p)) if 0.0 < p[i] < 1.0), key=lambda i: -sizes[i])
    small: list[int] = []
    if land and order:
        room = 4 * sizes[order[0]]
        while order and (room := room - sizes[order[-1]]) > 0:
            small.append(order.pop())

    for i in order:
        held.append(i)
        while len(held) == 3:
            a, b, c = (sizes[k] for k in held)
            step([b - c, c - a, a - b] if a != b or b != c else [1.0, -1.0, 0.0])
    if land:
        for i in held:
            drawn = float(next(draws) < p[i])
            shift, p[i] = (p[i] - drawn) * sizes[i], drawn
            free = sum(sizes[k] * (1 - p[k] if shift > 0 else p[k]) for k in small)
            part = min(1.0, abs(shift) / free) if free else 0.0
            for k in small:
                settle(k, p[k] + part * ((1 - p[k]) if shift > 0 else -p[k]))
        held.clear()
        for i in reversed(small):
            if 0.0 < p[i] < 1.0:
                held.append(i)
            if len(held) == 2:
                a, b = (sizes[k] for k in held)
                step([b, -a] if a and b else [1.0, -1.0])
        for i in held:
            p[i] = float(next(draws) < p[i])
    return np.array(p)


def _decide(level: int, land: bool):
    def block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_order", "size"], kind="stable")
        seed = [level, int(rows["source_hash"].iloc[0]) & 0xFFFFFFFF, int(key[1])]
        rows["p"] = move_to_corners(rows["p"].to_numpy(), rows["size"].to_numpy(), np.random.default_rng(seed), land)
        return rows

    return block


def balanced_sample(units: DataFrame) -> DataFrame:
    """Decide the fraction p of every unit; p becomes 0 or 1.

    ``units`` has columns doc_order, source_hash, size and p. Levels follow from the number of
    undecided units of the largest source; each is stored before the next one starts.
    """
    schema = units.schema
    waiting = units.filter((F.col("p") > 0) & (F.col("p") < 1))
    done = [units.filter((F.col("p") <= 0) | (F.col("p") >= 1))]
    counts = waiting.groupBy("source_hash").agg(F.count("*").alias("source_units"))
    largest = counts.agg(F.max("source_units")).first()[0] or 0
    level = 0
    while True:
        blocks = F.greatest(F.ceil(F.col("source_units") / BLOCK), F.lit(1)).cast("long")
        land = largest <= BLOCK
        moved = staged(
            waiting.join(counts, "source_hash")
            .withColumn("block", F.pmod(F.xxhash64("doc_order", F.lit(level)), blocks))
            .select("source_hash", "block", "doc_order", "size", "p")
            .groupBy("source_hash", "block")
            .applyInPandas(_decide(level, land), schema="source_hash long, block long, doc_order long, size long, p double")
            .select(*schema.names),
            "mix-level",
        )
        if land:
            return _union([*done, moved])
        done.append(moved.filter("p = 0 or p = 1"))
        waiting = moved.filter("p > 0 and p < 1")
        # A block leaves two undecided documents at most.
        counts = counts.select("source_hash", (2 * F.ceil(F.col("source_units") / BLOCK)).alias("source_units"))
        largest, level = 2 * -(-largest // BLOCK), level + 1


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def text_size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _row_hash() -> Column:
    missing = F.lit("\0none")
    return F.xxhash64("doc_id", F.coalesce("source", missing), F.coalesce("text", missing))


def _number(row_hash: str) -> Column:
    """Numbers rows of equal id, source and text from 1; they are interchangeable."""
    return F.row_number().over(Window.partitionBy(row_hash).orderBy(row_hash))


def mix_plan(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies, taken and row_hash.

    NULL texts have size 0, NULL sources form a source of their own, and rows that share a
    doc_id, even equal ones, are drawn each for itself but in a fixed order, so reruns agree.
    """
    sized = staged(docs.select("doc_id", "source", text_size(F.col("text")).alias("size"), _row_hash().alias("row_hash")), "mix-sizes")
    targets = staged(source_targets(sized), "mix-targets")
    # Equal rows need distinct keys to find their own result again.
    keyed = sized.withColumn("source_hash", F.xxhash64(F.coalesce("source", F.lit("\0none")))).withColumn(
        "doc_order", F.xxhash64("row_hash", _number("row_hash"))
    )
    wanted = keyed.join(targets, keyed.source.eqNullSafe(targets.source)).select(
        "doc_id", keyed.source, "source_hash", "doc_order", "row_hash", "size", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
    )
    fraction = F.col("rate") - F.floor("rate")
    drawn = balanced_sample(
        wanted.select("doc_order", "source_hash", "size", fraction.alias("p")).dropDuplicates(["doc_order"])
    ).select("doc_order", "p")
    copies = (F.floor("rate") + F.col("p")).cast("int")
    return wanted.join(drawn, "doc_order").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"), "row_hash"
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, numbered in ``mix_copy``."""
    # Equal rows share a list with the copies of each; only such rows have more than one entry.
    plan = mix_plan(docs).groupBy(F.col("row_hash").alias("mix_row")).agg(F.sort_array(F.collect_list("copies"), asc=False).alias("mix_copies"))
    taken = docs.withColumn("mix_hash", _row_hash()).join(plan.filter("mix_copies[0] > 0"), F.col("mix_hash") == F.col("mix_row"))
    copies = F.get("mix_copies", F.col("mix_number") - 1)
    return (
        taken.withColumn("mix_number", _number("mix_hash"))
        .filter(copies > 0)
        .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), copies)))
        .drop("mix_hash", "mix_row", "mix_copies", "mix_number")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_plan(docs).select("doc_id", "size", "source_size", "target", "taken")

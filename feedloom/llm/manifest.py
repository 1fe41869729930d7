"""Merkle manifest: one digest for a whole corpus, and for every document the proof that it belongs.

The documents of a source are leaves in the order of their ids. Every 16 neighbours form a run,
whose digest is a node of the next level, until one node is left. These nodes, one per source,
are the leaves of the tree above them. A proof holds the digests beside the path from a document
to the root, so anyone who knows the root can check a document alone.

The proofs come from pointer jumping. Every node starts with a pointer to its parent and the
digests of its siblings. A self-join replaces each pointer with the pointer found there and
appends the digests, which doubles the distance, so a tree of depth d needs log2(d) joins. The
documents of a run share their way up; they are one row until the proofs are complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.tables import staged
from feedloom.operators.ids import PARTITION, POSITION, assign_ids, tag_positions

#: Neighbours that share a parent.
RUN = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_STEP = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over all values; their lengths keep neighbours apart, and NULL differs from ''."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its way up."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all digests of a proof."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _beside(members: Column, at: Column) -> Column:
    """The digests before and after a member of a run."""
    digests = F.transform(members, lambda m: m["digest"])
    return F.struct(
        F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
        F.array_join(F.slice(digests, at + 2, F.lit(RUN)), "").alias("after"),
    )


def _runs(nodes: DataFrame, level: int, carried: str) -> DataFrame:
    """Neighbours of one level in runs: node (its name), tree, size (nodes of the level), run, members, digest."""
    members = F.array_sort(F.collect_list(F.struct("index", "digest", carried)))
    runs = nodes.groupBy("tree", "size", F.floor(F.col("index") / RUN).alias("run")).agg(members.alias("members"))
    digest = F.sha2(F.array_join(F.transform("members", lambda m: m["digest"]), ""), 256)
    return staged(
        runs.select(
            F.concat_ws("/", F.lit(level), "tree", "run").alias("node"), "tree", "size", "run", "members",
            # The only node of a level is the top of its tree as it stands.
            F.when(F.col("size") == 1, F.col("members")[0]["digest"]).otherwise(digest).alias("digest"),
        ),
        "manifest-runs",
    )


def _grow(nodes: DataFrame, level: int, largest: int, carried: str) -> list[DataFrame]:
    """The runs of every level, from the given nodes up to the tops of their trees."""
    levels = [_runs(nodes, level, carried)]
    while largest > RUN:
        largest = -(-largest // RUN)
        below = levels[-1].filter(F.col("size") > RUN)
        above = below.select("tree", F.ceil(F.col("size") / RUN).alias("size"), F.col("run").alias("index"), "digest", "node")
        levels.append(_runs(above, level + len(levels), "node"))
    return levels


def _numbered(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """Leaves with tree (number of their source), size (leaves in it) and index; how many sources; the largest size.

    Leaves are sorted over all tasks. What a source's earlier tasks hold gives each task its
    offset, so a source of any size is numbered in parallel.
    """
    order = [F.col("source").asc_nulls_first(), F.col("row.doc_id").asc_nulls_first(), F.col("digest")]
    tagged = staged(tag_positions(leaves, order), "manifest-order")
    pieces = tagged.groupBy(PARTITION, "source").agg(F.count("*").alias("n"), F.min(POSITION).alias("first"))
    sizes = pieces.groupBy("source").agg(F.sum("n").alias("size"))
    sources = assign_ids(staged(tag_positions(sizes, [F.col("source").asc_nulls_first()]), "manifest-sources"), -1, "tree")
    earlier = Window.partitionBy("source").orderBy(PARTITION).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.col(PARTITION).alias("part"), F.col("source").alias("of"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("offset"),
    )
    offsets = offsets.join(sources, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    numbered = tagged.join(offsets, (F.col(PARTITION) == F.col("part")) & F.col("source").eqNullSafe(F.col("of")))
    count, largest = sources.agg(F.count("*"), F.max("size")).first()
    return numbered.select("tree", "size", (F.col(POSITION) + F.col("offset")).alias("index"), "digest", "row"), count, largest or 0


def _pointers(levels: list[DataFrame], first_above: int) -> DataFrame:
    """Every node with a pointer to its parent and the digests beside it: node, up, path, subroot, height."""
    found = []
    for height, runs in enumerate(levels[1:]):
        at = runs.select("node", "size", "members", F.posexplode("members").alias("at", "member"))
        found.append(
            at.select(
                F.col("member.node").alias("node"), F.col("node").alias("up"),
                F.when(F.col("size") > 1, F.array(_beside(F.col("members"), F.col("at")))).otherwise(F.array()).cast(_STEP).alias("path"),
                (F.col("member.digest") if height + 1 == first_above else F.lit(None)).cast("string").alias("subroot"),
                F.lit(height).alias("height"),
            )
        )
    top = levels[-1].select(
        "node", F.lit(None).cast("string").alias("up"), F.array().cast(_STEP).alias("path"),
        F.lit(None).cast("string").alias("subroot"), F.lit(len(levels) - 1).alias("height"),
    )
    return staged(reduce(DataFrame.unionByName, found, top), "manifest-pointers")


def _jump(pointers: DataFrame, distance: int) -> DataFrame:
    """Pointers of twice the distance. Only nodes that high can be pointed at, so few rows are looked up."""
    above = pointers.filter(F.col("height") >= distance).select(
        F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"), F.col("subroot").alias("passed")
    )
    return staged(
        pointers.join(above, "up", "left").select(
            "node", F.col("next").alias("up"), F.concat("path", F.coalesce("rest", F.array().cast(_STEP))).alias("path"),
            F.coalesce("subroot", "passed").alias("subroot"), "height",
        ),
        "manifest-pointers",
    )


def manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, the columns to ``keep``, leaf, subroot, root and path.

    ``columns`` enter the leaf's digest. ``path`` lists the digests before and after each node on
    the way up, for :func:`folded_root`. NULL is a source of its own and comes first, as do NULL
    ids; rows that share an id are leaves of their own, in the order of their digests. An empty
    table has an empty manifest.
    """
    row = F.struct("doc_id", *keep).alias("row")
    leaves = staged(docs.select("source", leaf_digest(*[F.col(c) for c in columns]).alias("digest"), row), "manifest-leaves")
    numbered, sources, largest = _numbered(leaves)
    levels = _grow(numbered, 0, largest, "row")
    tops = [
        runs.filter(F.col("size") <= RUN).select(
            F.lit(-1).alias("tree"), F.lit(sources).alias("size"), F.col("tree").alias("index"), "digest", "node"
        )
        for runs in levels
    ]
    first_above = len(levels)
    levels += _grow(reduce(DataFrame.unionByName, tops), first_above, sources, "node")
    pointers, distance = _pointers(levels, first_above), 1
    while distance < len(levels) - 1:
        pointers, distance = _jump(pointers, distance), 2 * distance
    top = levels[-1].select("digest").first()

    proofs = levels[0].join(pointers.select("node", "path", "subroot"), "node")
    proofs = proofs.select("size", "members", "path", "subroot", F.posexplode("members").alias("at", "member"))
    own = F.when(F.col("size") > 1, F.array(_beside(F.col("members"), F.col("at")))).otherwise(F.array()).cast(_STEP)
    return proofs.select(
        "member.row.*", F.col("member.digest").alias("leaf"), "subroot", F.lit(top and top.digest).cast("string").alias("root"),
        F.concat(own, "path").alias("path"),
    )

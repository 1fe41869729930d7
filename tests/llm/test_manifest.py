"""The Merkle manifest against a tree built in plain Python."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from feedloom.llm import manifest
from tests.llm.rows import corpus, documents


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc, text, lang, source, n_chars, *_):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n_chars, text)])


def climb(nodes, members, proofs):
    """Reduce nodes to one; members[i] are the documents below node i, whose proofs grow."""
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for i, below in enumerate(members):
            low = i - i % 16
            for doc in below:
                proofs[doc] += nodes[low:i] + nodes[i + 1 : low + 16]
        nodes, members = [digest(*nodes[r : r + 16]) for r in runs], [sum(members[r : r + 16], []) for r in runs]
    return nodes[0]


def tree(rows):
    sources, proofs = defaultdict(list), defaultdict(list)
    for row in rows:
        sources[row[3]].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subroots, below = [], []
    for source in order:
        leaves = sorted(sources[source])
        below.append([r[0] for r in leaves])
        subroots.append(climb([leaf_of(*r) for r in leaves], [[r[0]] for r in leaves], proofs))
    return dict(zip(order, subroots)), climb(subroots, below, proofs), proofs


MANY_SOURCES = [(i, f"t{i}", None, f"s{i % 40}" if i < 90 else "big", i, "") for i in range(700)]


@pytest.mark.parametrize("rows", [corpus(), corpus()[:1], MANY_SOURCES, [(i, "t", "x", "one", 1, "") for i in range(17)]])
def test_digests_and_proofs_match_a_plain_tree(spark, rows):
    subroots, root, proofs = tree(rows)
    found = manifest.manifest(documents(spark, rows), keep=("source",))
    found = found.withColumn("proof", manifest.proof_digest(F.col("path"))).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("path")))
    got = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof, r.folded) for r in found.collect()}
    assert got == {r[0]: (leaf_of(*r), subroots[r[3]], root, digest(*proofs[r[0]]), root) for r in rows}


def test_a_changed_document_misses_the_root_and_odd_tables_work(spark):
    proofs = manifest.manifest(documents(spark), keep=("text",))
    forged = proofs.withColumn("folded", manifest.folded_root(manifest.leaf_digest(F.lower("text")), F.col("path")))
    assert forged.filter("folded = root").count() == 0
    assert manifest.manifest(documents(spark, [])).count() == 0
    same = manifest.manifest(documents(spark, [(None, "same", None, None, None, None)] * 20))
    assert same.count() == 20 and same.filter(manifest.folded_root(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0

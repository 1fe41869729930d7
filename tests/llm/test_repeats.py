"""Operators on repeated text against brute-force versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict
import numpy as np

from feedloom.llm import components, jaccard_join, line_dedup, repeated_passages
from feedloom.llm.tables import staged
from tests.llm.rows import corpus, documents, sentence


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def lower(text):
    return (text or "").encode().lower()


def test_shared_lines_stay_only_in_the_first_document(spark):
    holders = defaultdict(set)
    key = lambda line: line.strip(b" \t\n\x0b\f\r").decode()
    for doc, text, *_ in corpus():
        for line in lower(text).split(b"\n"):
            holders[key(line)].add(doc)
    found = by_id(line_dedup.drop_shared_lines_in_batches(documents(spark)))
    for doc, text, *_ in corpus():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(lower(x))) < 10 or min(holders[key(lower(x))]) == doc]
        assert found[doc].kept_text == "\n".join(kept)
        assert tuple(found[doc].line_counts) == (len(lines), len(lines) - len(kept))


def test_cleaned_documents_keep_their_columns_and_empty_tables_work(spark):
    docs = documents(spark)
    cleaned = line_dedup.remove_shared_lines(docs)
    assert cleaned.columns == docs.columns
    assert all(r.n_chars == len(r.text) and r.text.strip() for r in cleaned.collect())
    empty = documents(spark, [])
    assert line_dedup.remove_shared_lines(empty).count() == 0
    assert jaccard_join.keep_one_of_each_group(empty).count() == 0
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_similar_groups_match_the_comparison_of_all_pairs(spark):
    for size, percent in ((3, 90), (2, 60)):
        sets = {}
        for doc, text, *_ in corpus():
            words = lower(text).split()
            n = min(size, len(words))
            sets[doc] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
        group = {d: d for d in sets}
        for _ in sets:
            for a in sets:
                for b in sets:
                    if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        group[a] = group[b] = min(group[a], group[b])
            if all(group[group[d]] == group[d] for d in group):
                break
        found = by_id(jaccard_join.similar_groups(documents(spark), size, percent))
        assert {d: (r.n_shingles, r.component_id) for d, r in found.items()} == {d: (len(sets[d]), group[d]) for d in sets}


def test_only_related_sets_share_signatures():
    """Similar sets at the very threshold always meet; unrelated ones of any content don't."""
    rng = np.random.default_rng(4)
    draw = lambda n: rng.integers(0, 1 << 64, n, np.uint64)
    for percent in (60, 80, 90):
        for n in [*range(1, 60), *rng.integers(60, 3_000, 150).tolist()]:
            a = draw(n)
            differ = (100 - percent) * n // (100 + percent)
            smaller, edited = a[: -(-n * percent // 100)], np.append(a[differ:], draw(differ))
            for b in (smaller, edited):
                assert np.intersect1d(jaccard_join.signatures(a, percent), jaccard_join.signatures(b, percent)).size
    keys = np.concatenate([jaccard_join.signatures(draw(n), 80) for n in rng.integers(100, 400, 1_000)])
    assert len(np.unique(keys)) == len(keys)
    assert len(jaccard_join.signatures(draw(35_000), 80)) < 35_000


def test_large_clusters_are_compared_block_by_block(spark, monkeypatch):
    whole = by_id(jaccard_join.similar_groups(documents(spark), 2, 60))
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 3)
    monkeypatch.setattr(jaccard_join, "SHARE_SETS", 2)
    assert by_id(jaccard_join.similar_groups(documents(spark), 2, 60)) == whole


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark, monkeypatch):
    plans = []

    def planned(df, label):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return staged(df, label)

    monkeypatch.setattr(jaccard_join, "staged", planned)
    monkeypatch.setattr(components, "staged", planned)
    planned(jaccard_join.similar_groups(documents(spark), 2, 60), "groups")
    joins = re.findall(r"(\w+Join) \[(\w+)#", "\n".join(plans))
    assert {key for kind, key in joins if kind.startswith("Broadcast")} <= {"component"}
    assert len([key for kind, key in joins if kind == "SortMergeJoin"]) > 8


def test_chains_of_near_copies_keep_together(spark):
    """Each text resembles its neighbours alone, so most of the cluster is unlike its first text."""
    words = sentence(random.Random(7), 400).split()
    rows = [(i, " ".join(words[i * 6 : i * 6 + 100]), None, None, 0, "") for i in range(50)] + [(None, "a b c d", None, None, 0, "")]
    found = jaccard_join.similar_groups(documents(spark, rows), 3, 80).collect()
    assert {r.component_id for r in found if r.doc_id is not None} == {0}
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_repeated_passages_match_a_search_of_every_window(spark):
    seen, expected = set(), {}
    for doc, text, *_ in sorted(corpus()):
        data = (text or "").encode()
        removed = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            removed[i : i + 100] |= window in seen
            seen.add(window)
        spans = int((np.diff(np.append(0, removed).astype(int)) == 1).sum())
        kept = bytes(b for b, r in zip(data, removed) if not r)
        expected[doc] = (len(data), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest())
    found = by_id(repeated_passages.remove_repeated_passages(documents(spark)))
    assert {d: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for d, r in found.items()} == expected
    assert Counter(n > 0 for _, n, *_ in expected.values())[True] > 10

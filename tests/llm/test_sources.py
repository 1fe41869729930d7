"""Web archives, benchmark search and source mixing."""

import base64
import hashlib
import re
from collections import defaultdict

from feedloom.llm import decontamination, mixing, warc
from tests.llm.rows import corpus, documents


def test_archives_round_trip(spark, scratch):
    html = {5: "<p>é</p>\r\n\r\nWARC/1.1", 3: "same", 9: "same", 4: None, 7: "", 8: "x" * 100_000}
    rows = [(i, None if i == 3 else f"http://a.example/{i}\r\n", t) for i, t in html.items()]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), f"{scratch}/w")
    found = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/w").collect()}
    assert len(found) == len(html)
    for i, text in html.items():
        r, data = found[f"<urn:page:{i}>"], (text or "").encode()
        first = min(k for k, t in html.items() if (t or "") == (text or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", f"<urn:page:{first}>"))
        assert r.payload is None if first != i else bytes(r.payload) == data
    only = warc.read_archives(spark, f"{scratch}/w", "record_type string, record_id string").filter("record_type = 'revisit'")
    assert {r.record_id for r in only.collect()} == {"<urn:page:9>", "<urn:page:7>"}


def test_benchmark_windows_match_a_search_of_every_position(spark):
    texts = [r[1] for r in corpus() if r[1] and len(r[1].split()) > 30]
    items = [("i1", " ".join(texts[0].split()[3:20])), ("i2", texts[1].upper()), ("i2", "ab"), ("i4", None), ("i5", "?"), ("i6", "one, two")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    terms = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    windows = defaultdict(set)
    for item, text in items:
        own = terms(text)
        n = min(10, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            windows[tuple(own[i : i + n])].add(item)
    found = {r.doc_id: r for r in decontamination.find_contamination(documents(spark), benchmark).collect()}
    for doc, text, *_ in corpus():
        own, hit, held = terms(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    held |= windows[tuple(own[i : i + n])]
        assert (found[doc].n_words, found[doc].n_hit, found[doc]["items"]) == (len(own), len(hit), sorted(held))
    clean = decontamination.remove_contaminated(documents(spark), benchmark)
    assert {r.doc_id for r in clean.collect()} == {d for d, r in found.items() if not r.n_hit}


def test_mix_meets_its_targets_and_repeats_itself(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 40)  # several levels
    rows = [(i, "w " * (1 + i * 7 % 50), None, "abcd"[i % 4] if i % 9 else None, 0, "") for i in range(600)]
    docs = documents(spark, rows)
    plan = mixing.mix_plan(docs).collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in plan:
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
        assert r.copies in (0, 1, 2) and r.source_size >= r["size"]
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 50 for s in target)
    assert sorted(plan, key=str) == sorted(mixing.mix_plan(docs).collect(), key=str)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == [*docs.columns, "mix_copy"] and mixed.count() == sum(r.copies for r in plan)
    assert mixing.mix_documents(documents(spark, [])).count() == 0


def test_equal_rows_are_drawn_each_for_itself(spark):
    rows = [(None, "w " * 9, None, "a", 0, "")] * 300 + [(i, "w " * 3, None, "b", 0, "") for i in range(300)]
    docs = documents(spark, rows)
    plan = [r for r in mixing.mix_plan(docs).collect() if r.source == "a"]
    assert len(plan) == 300 and abs(sum(r.taken for r in plan) - plan[0].target) <= 3
    mixed = mixing.mix_documents(docs)
    assert mixed.filter("source = 'a'").count() == sum(r.copies for r in plan)


def test_archives_of_other_writers_are_read(spark, scratch):
    """Made-up responses with another status and without a length of their own."""
    bodies = {"a": b"HTTP/1.1 404 Not Found\r\nContent-Length: 4\r\n\r\ngone", "b": b"HTTP/1.0 200 Fine\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nok\r\n0\r\n\r\n", "c": b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\nend"}
    with open(f"{scratch}/crawl.warc", "wb") as file:
        for name, body in bodies.items():
            head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:{name}>\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: {len(body)}\r\n\r\n"
            file.write(head.encode() + body + b"\r\n\r\n")
    found = {r.record_id: (r.payload_bytes, bytes(r.payload)) for r in warc.read_archives(spark, scratch).collect()}
    payloads = {f"<urn:{n}>": b.split(b"\r\n\r\n", 1)[1] for n, b in bodies.items()}
    assert found == {n: (len(p), p) for n, p in payloads.items()}

"""Copied passages against a search of every window."""

import random
from itertools import accumulate

from feedloom.llm.copied_passages import LENGTH, remove_copied_passages
from tests.llm.rows import corpus, documents, sentence


def passages(seed=5):
    """The usual corpus, and texts that share openings, middles and ends of one passage."""
    rng = random.Random(seed)
    shared = sentence(rng, 80).split()
    rows = corpus()
    for i in range(60):
        low, high = sorted(rng.sample(range(80), 2))
        text = sentence(rng, rng.randint(0, 30)).split() + shared[low:high] * rng.choice([1, 1, 2]) + sentence(rng, rng.randint(0, 9)).split()
        rows.append((10_000 + i, rng.choice([" ", "\n", " \t "]).join(text), "en", "a", 0, ""))
    return rows


def test_words_of_every_repeated_window_go(spark):
    texts = {doc: (text or "").split() for doc, text, *_ in passages()}
    seen, expected = {}, {}
    for doc, words in sorted(texts.items()):
        copied = [0] * (len(words) + 1)
        for i in range(len(words) - LENGTH + 1):
            window = tuple(words[i : i + LENGTH])
            if window in seen:
                copied[i] += 1
                copied[i + LENGTH] -= 1
            seen.setdefault(window, (doc, i))
        expected[doc] = (len(words), " ".join(w for w, n in zip(words, accumulate(copied)) if not n))
    found = {r.doc_id: r for r in remove_copied_passages(documents(spark, passages())).collect()}
    assert {d: (r.n_words, r.kept_text) for d, r in found.items()} == expected
    factors = [(d, f) for d, r in found.items() for f in r.factors]
    assert len(factors) > 60
    for doc, f in factors:
        assert (f.source_doc, f.source_start) < (doc, f.start)
        assert texts[f.source_doc][f.source_start :][: f.words] == texts[doc][f.start :][: f.words]


def test_rows_without_or_with_equal_ids(spark):
    text, other = sentence(random.Random(1), 50), sentence(random.Random(2), 50)
    row = lambda doc, text: (doc, text, None, None, None, None)
    docs = documents(spark, [row(None, text), row(None, other), row(1, text), row(2, other + " x"), row(2, text), row(2, text)])
    assert sorted(len(r.kept_text.split()) for r in remove_copied_passages(docs).collect()) == [0, 0, 0, 0, 50, 51]
    assert remove_copied_passages(documents(spark, [])).count() == 0

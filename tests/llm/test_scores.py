"""Learned and rule-based scores: exact counts, and held-out accuracy on texts the test makes."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedloom.llm import language_id, language_model, quality_classifier, quality_rules
from tests.llm.rows import corpus, documents, sentence


def test_metrics_match_plain_counts(spark):
    from pyspark.sql import functions as F

    rows = documents(spark).select("doc_id", quality_rules.text_metrics(F.col("text")).alias("m")).collect()
    texts = {r[0]: r[1] or "" for r in corpus()}
    for r in rows:
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (r.m.n_words, r.m.word_chars) == (len(words), sum(map(len, words)))
        assert (r.m.n_dup_lines, r.m.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))


def test_rules_keep_columns_and_reject_outliers_of_a_group(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 80), "en", "a", 0, "") for i in range(60)]
    rows += [(100, " ".join(w + "$$$" for w in sentence(rng, 80).split()), "en", "a", 0, ""), (101, None, None, None, 0, "")]
    docs = documents(spark, rows)
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60))
    assert quality_rules.keep_good_documents(documents(spark, [])).count() == 0


def test_small_groups_have_fences_of_their_own(spark):
    """A source that writes many symbols keeps its documents, however few they are."""
    rng = random.Random(3)
    marked = lambda mark: " ".join(w + mark for w in sentence(rng, 80).split())
    rows = [(i, sentence(rng, 80), "en", "plain", 0, "") for i in range(400)]
    rows += [(1000 + i, marked("$$$"), "en", "prices", 0, "") for i in range(40)]
    rows += [(2000 + i, marked("$$$"), "en", "few prices", 0, "") for i in range(3)]
    rows += [(3000, marked("$" * 20), "en", "prices", 0, "")]
    kept = {r.doc_id for r in quality_rules.keep_good_documents(documents(spark, rows)).collect()}
    assert kept == {r[0] for r in rows} - {3000}


def test_languages_of_new_texts(spark):
    syllables = {"xx": ["sch", "ein", "ung"], "yy": ["eau", "oui", "tre"]}
    rng = random.Random(5)
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20))
    rows = [(i, text(lang), lang, "a", 0, "") for i, lang in enumerate(["xx", "yy"] * 30)]
    model = language_id.train(documents(spark, rows))
    new = [(0, text("xx"), None, "", 0, ""), (1, text("yy"), None, "", 0, ""), (2, None, None, "", 0, ""), (3, "12 !", None, "", 0, "")]
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(documents(spark, new), *model).collect()}
    assert [found[i][0] for i in range(4)] == ["xx", "yy", "und", "und"]
    assert found[0][1] > 0.9 and found[2][1] == 0


def test_a_rare_language_is_learned_from_few_texts_among_many(spark, scratch):
    rare = "doc_id in (1, 2)"
    docs = spark.range(200_000).selectExpr("id as doc_id").selectExpr(
        "doc_id", f"if({rare}, 'eau oui tre quoi', 'schein ungen') as text", f"if({rare}, 'yy', 'xx') as lang"
    )
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = language_id.identified_languages(spark, scratch).filter(rare).collect()
    assert [r.lang_pred for r in found] == ["yy", "yy"]


def test_classifier_separates_held_out_texts(spark):
    rng = random.Random(7)
    make = lambda good: sentence(rng, 40) if good else " ".join(w + "%%" for w in sentence(rng, 40).split())
    labels = [i % 3 > 0 for i in range(150)]
    model = quality_classifier.train([make(x) for x in labels], [int(x) for x in labels])
    new = [(i, make(i % 2), None, None, 0, "") for i in range(20)] + [(99, None, None, None, 0, "")]
    scores = {r.doc_id: r.score for r in quality_classifier.score(documents(spark, new), model).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(20))
    assert 0 <= scores[99] <= 1


def test_language_model_counts_and_probabilities(spark, monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 60)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 50)  # the others take the join
    docs = documents(spark)
    learn = docs.filter("doc_id % 2 = 0")
    path = os.path.join(os.environ["TOKENIZER_DIR"], language_model.VOCABULARY)
    tokens = {r[0]: [*language_model.split_words(r[1]), None] for r in corpus()}
    counts = Counter(w for d, t in tokens.items() if d % 2 == 0 for w in t)
    total, unit = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for r in language_model.score_texts(docs, learn, path).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / unit) for w in own))
        assert r.score < 0


def test_scores_do_not_depend_on_which_words_tasks_hold(spark, monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 60)
    docs = documents(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], language_model.VOCABULARY)
    scores = []
    for held in (1 << 17, 5):
        monkeypatch.setattr(language_model, "FREQUENT_WORDS", held)
        scores.append({r.doc_id: r.score for r in language_model.score_texts(docs, docs.filter("doc_id % 2 = 0"), path).collect()})
    assert scores[0] == pytest.approx(scores[1])


def test_reused_words_are_counted_before_their_position():
    assert language_model.reused(np.array([4, 7, 4, 4, 7, 1])).tolist() == [0, 0, 1, 2, 1, 0]
    assert language_model.reused(np.zeros(0, np.int64)).tolist() == []


def test_attention_scores_add_up_and_see_no_later_subword(monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 60)
    rng = np.random.default_rng(0)
    language = [np.append(rng.integers(5, 25, 60), language_model.END) for _ in range(20)]
    begins = np.arange(language_model.END + 1) % 2 == 0
    net = language_model.train(language, begins)
    read = np.array([[language_model.END, 7, 9]])
    every = np.arange(language_model.END + 1)
    mixture = language_model.attend(net, read)[0][0, -1]
    assert (net.emit[every] @ mixture).sum() == pytest.approx(1, abs=1e-3)
    begin = language_model.subword_probabilities(net, np.array([language_model.END, 7, 9, 8]))[1]
    assert begin[-1] == pytest.approx((net.emit[every[begins]] @ mixture).sum(), abs=1e-3)
    ids = np.concatenate([[language_model.END], language[0]])
    changed = np.append(ids[:-1], 3)
    a, b = (language_model.subword_probabilities(net, x) for x in (ids, changed))
    assert np.allclose(a[0, :-1], b[0, :-1]) and a.shape == (2, len(ids) - 1)


def test_texts_in_a_row_score_as_alone(monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 30)
    rng = np.random.default_rng(1)
    end = [language_model.END]
    texts = [np.append(rng.integers(5, 25, n), end) for n in (0, 3, 15, 16, 17, 60, 0, 1, 28, 29)]
    net = language_model.train(texts, np.arange(language_model.END + 1) % 2 == 0)
    openings = np.cumsum([0, *map(len, texts[:-1])])
    together = language_model.subword_probabilities(net, np.concatenate([end, *texts]), openings, 3)
    alone = [language_model.subword_probabilities(net, np.concatenate([end, t])) for t in texts]
    assert np.allclose(together, np.concatenate(alone, axis=1), rtol=1e-4)


def test_attention_helps_where_the_latest_subword_says_nothing(monkeypatch):
    """Two made-up languages share every second subword; only earlier ones tell which language it is."""
    monkeypatch.setattr(language_model, "STEPS", 1500)
    rng = np.random.default_rng(2)

    def text(language: int) -> np.ndarray:
        ids = np.full(80, 7)
        ids[1::2] = rng.integers(0, 20, 40) + 100 * (language + 1)
        return np.append(ids, language_model.END)

    net = language_model.train([text(i % 2) for i in range(200)], np.ones(language_model.END + 1, bool))
    held_out = [np.append(language_model.END, text(i % 2)) for i in range(20)]
    score = lambda: sum(np.log10(language_model.subword_probabilities(net, t)[0]).sum() for t in held_out)
    with_attention = score()
    net.value[:] = 0
    assert with_attention > score() + 20 * 40 * 0.1


def test_tasks_train_on_windows_in_proportion_to_their_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "STEPS", 30)
    path = os.path.join(os.environ["TOKENIZER_DIR"], language_model.VOCABULARY)
    with open(path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    rng = random.Random(4)
    rows = [(i, sentence(rng, 200), None, None, 0, "") for i in range(200)]
    subwords = language_model.Subwords(ranks.value)
    lexicon = language_model.Lexicon(subwords)
    spelled = [lexicon.spell(lexicon.read([*language_model.split_words(r[1]), b""]))[0] for r in rows]

    def changed(docs) -> int:
        net = language_model.train(spelled[:20], subwords.begins_word())
        before = net.last.copy()
        language_model.train_everywhere(net, docs, ranks)
        assert np.isfinite(net.last).all()
        return int((net.last != before).any(axis=1).sum())

    assert changed(documents(spark, [])) == 0
    assert 0 < changed(documents(spark, rows[:20])) < changed(documents(spark, rows))


def test_model_predicts_held_out_texts_better_than_word_shares(spark):
    """Two made-up languages: only context tells which one's words come next."""
    rng = random.Random(9)
    syllables = (["sch", "ein", "ung", "der"], ["eau", "oui", "tre", "qu"])
    vocabularies = [["".join(rng.choices(own, k=4)) for _ in range(150)] for own in syllables]
    rows = [(i, " ".join(rng.choices(vocabularies[i % 2], k=60)), None, None, 0, "") for i in range(200)]
    docs = documents(spark, rows)
    path = os.path.join(os.environ["TOKENIZER_DIR"], language_model.VOCABULARY)
    held_out = language_model.score_texts(docs, docs.filter("doc_id < 160"), path).filter("doc_id >= 160").collect()
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_model_learns_from_texts_outside_its_sample(spark, monkeypatch):
    """New words of a made-up language that the sample lacks score nearly as if it were there."""
    monkeypatch.setattr(language_model, "STEPS", 300)
    rng = random.Random(9)
    syllables = (["sch", "ein", "ung", "der"], ["eau", "oui", "tre", "qu"])
    rows = [(i, " ".join("".join(rng.choices(syllables[i % 2], k=5)) for _ in range(60)), None, None, 0, "") for i in range(200)]
    docs = documents(spark, rows)
    path = os.path.join(os.environ["TOKENIZER_DIR"], language_model.VOCABULARY)
    scores = []
    for sample in ("true", "doc_id % 2 = 0"):
        monkeypatch.setattr(language_model, "training_sample", lambda docs, n, sample=sample: docs.filter(sample))
        found = language_model.score_texts(docs, docs.filter("doc_id < 160"), path).filter("doc_id >= 160 and doc_id % 2 = 1")
        scores.append(sum(r.score for r in found.collect()))
    assert scores[1] > 1.15 * scores[0]


def test_signs_without_letters_have_no_language(spark):
    docs = documents(spark, [(i, t, None, None, 0, "") for i, t in enumerate(["² ½ Ⅷ", "12 %", "½ a"])])
    found = language_id.predict(docs, ["x", "y"], np.zeros((language_id.BUCKETS, 2), np.float32)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {0: "und", 1: "und", 2: "x"}

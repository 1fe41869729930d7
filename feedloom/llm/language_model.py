"""Scores documents with a small causal self-attention model on subword ids.

The network reads the subwords before a position with one attention head and mixes a number of
learned subword distributions by what it read. It starts from a small sample, trained in numpy.
The distributions are then learned from all successive subwords of the corpus, and every task goes
on training the attention weights on windows drawn in proportion to its texts.
It predicts the first subword of a word. The rest of the word is predicted twice, by the network
and by how often each word is the one that its first subword begins, and both are averaged. Words
that the text has used already get some extra probability. The shares and the unigram baseline
count all words of all documents of the training part. Tasks hold the counts of the most frequent
words; the other words of a text meet theirs in a join, with the same result.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.hashing import Text
from feedloom.llm.language_id import training_sample
from feedloom.llm.tables import held_out, staged, table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: How texts are split before their pieces are encoded; it belongs to the vocabulary file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Id that starts and ends every text; the vocabulary leaves it free.
END = 50_256
#: Positions that the attention sees, and how many of them a window scores; the rest is context.
CONTEXT, STRIDE = 16, 12
WIDTH, COMPONENTS = 8, 32
#: The network starts from about this many documents of the training part, in so many steps.
TRAINING_DOCUMENTS, STEPS, BATCH = 2_000, 3_000, 64
#: Tasks then train on one window for so many windows' worth of words.
WORDS_PER_TRAINED = 16
#: Words whose counts every task holds; it saves their way through the join.
FREQUENT_WORDS = 1 << 17
#: Weight of the corpus shares of whole words against the network.
WORD_SHARE = 0.6
#: Weight of the words used so far in a long text; half of it after ``REUSE_WORDS`` words.
REUSE, REUSE_WORDS = 0.15, 100
#: Distinct words a task remembers with their subwords, and bytes of text it reads at once.
_REMEMBERED, _PIECE = 1_000_000, 4_000_000
#: Weights that follow the gradient.
_ATTENTION = ("embed", "place", "query", "key", "value", "last")


@dataclass
class Network:
    """Weights: embeddings, positions, the attention head, and the mixed distributions."""

    embed: np.ndarray  # subword, width
    place: np.ndarray  # position, width
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray  # width, component
    last: np.ndarray  # subword, component: what the latest subword says by itself
    emit: np.ndarray  # subword, component: the distributions, columns add up to 1
    begin: np.ndarray  # component: its share of subwords that begin a word
    squares: dict[str, np.ndarray]  # squared gradients so far; they shorten further steps


def attend(net: Network, read: np.ndarray) -> tuple[np.ndarray, ...]:
    """Mixture weights at every position of windows of subwords; position i sees 0 to i."""
    x = net.embed[read] + net.place[: read.shape[1]]
    q, k, v = x @ net.query, x @ net.key, x @ net.value
    scores = q @ k.transpose(0, 2, 1)
    scores += np.triu(np.full(scores.shape[1:], -1e9, np.float32), 1)
    scores -= scores.max(axis=2, keepdims=True)
    weights = np.exp(scores, out=scores)
    weights /= weights.sum(axis=2, keepdims=True)
    mixture = weights @ v
    mixture += net.last[read]
    mixture -= mixture.max(axis=2, keepdims=True)
    np.exp(mixture, out=mixture)
    mixture /= mixture.sum(axis=2, keepdims=True)
    return mixture, weights, x, q, k, v


def descend(net: Network, windows: np.ndarray) -> np.ndarray:
    """One step of the attention weights along the gradient (Adagrad).

    Returns how much of every predicted subword each distribution explains.
    """
    f = np.float32
    read, target = windows[:, :-1], windows[:, 1:]
    mixture, weights, x, q, k, v = attend(net, read)
    share = mixture * net.emit[target]
    share /= share.sum(axis=2, keepdims=True)

    def update(name: str, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        net.squares[name][rows] += gradient**2
        getattr(net, name)[rows] -= f(0.1) * gradient / np.sqrt(net.squares[name][rows])

    error = (mixture - share) / BATCH
    d_v = weights.transpose(0, 2, 1) @ error
    d_weights = error @ v.transpose(0, 2, 1)
    d_scores = weights * (d_weights - (d_weights * weights).sum(axis=2, keepdims=True))
    d_q, d_k = d_scores @ k, d_scores.transpose(0, 2, 1) @ q
    d_x = d_q @ net.query.T + d_k @ net.key.T + d_v @ net.value.T
    flat = x.reshape(-1, WIDTH).T
    used, at = np.unique(read, return_inverse=True)
    d_embed, d_last = np.zeros((len(used), WIDTH), f), np.zeros((len(used), COMPONENTS), f)
    np.add.at(d_embed, at.ravel(), d_x.reshape(-1, WIDTH))
    np.add.at(d_last, at.ravel(), error.reshape(-1, COMPONENTS))
    update("query", flat @ d_q.reshape(-1, WIDTH))
    update("key", flat @ d_k.reshape(-1, WIDTH))
    update("value", flat @ d_v.reshape(-1, COMPONENTS))
    update("place", d_x.sum(axis=0), slice(0, read.shape[1]))
    update("embed", d_embed, used)
    update("last", d_last, used)
    return share


def train(sequences: list[np.ndarray], begins_word: np.ndarray, seed: int = 11) -> Network:
    """Train on id sequences that end with ``END``; ``begins_word`` marks ids that begin a word.

    The distributions are re-estimated from the subwords that each of them explained so far,
    recent batches counting more.
    """
    random = np.random.default_rng(seed)
    size, f = END + 1, np.float32
    stream = np.concatenate([np.array([END, END]), *sequences])
    unigram = np.bincount(stream, minlength=size) + 0.01
    unigram /= unigram.sum()
    normal = lambda *shape: random.normal(0, 0.1, shape).astype(f)
    net = Network(
        normal(size, WIDTH), normal(CONTEXT, WIDTH), normal(WIDTH, WIDTH), normal(WIDTH, WIDTH),
        normal(WIDTH, COMPONENTS), normal(size, COMPONENTS), np.zeros((size, COMPONENTS), f),
        np.zeros(COMPONENTS, f), {},
    )
    explained = (unigram[:, None] * random.gamma(1.0, 1.0, (size, COMPONENTS)) * 1000).astype(f)
    net.squares = {n: np.full_like(getattr(net, n), 1e-3) for n in _ATTENTION}

    def estimate() -> None:
        net.emit = explained + 50 * unigram[:, None].astype(f)
        net.emit /= net.emit.sum(axis=0)

    length = min(CONTEXT, len(stream) - 1)
    for step in range(STEPS):
        if step % 10 == 0:
            estimate()
            explained *= f(0.9)
        starts = random.integers(0, len(stream) - length, BATCH)
        windows = stream[starts[:, None] + np.arange(length + 1)]
        share = descend(net, windows)
        np.add.at(explained, windows[:, 1:].ravel(), share.reshape(-1, COMPONENTS))
    estimate()
    net.begin = net.emit[begins_word].sum(axis=0)
    return net


def subword_probabilities(
    net: Network, ids: np.ndarray, openings: np.ndarray | None = None, windows_at_once: int = 256
) -> np.ndarray:
    """Two rows for every id after the first: its probability given those before it, and the
    probability that a word begins there.

    Texts follow each other; ``openings`` are the positions of the ``END`` before each of them.
    Windows overlap within a text: each scores its last positions, and the first one all of them.
    """
    n = len(ids) - 1
    openings = np.zeros(1, np.int64) if openings is None else openings
    ends = np.append(openings[1:], n)
    out = np.empty((2, n + CONTEXT), np.float32)
    windows = np.lib.stride_tricks.sliding_window_view(np.append(ids, np.full(2 * CONTEXT, END)), CONTEXT + 1)
    further = np.maximum(-((openings + CONTEXT - ends) // STRIDE), 0)
    number = np.arange(further.sum()) - np.repeat(np.cumsum(further) - further, further)
    later = np.repeat(openings, further) + STRIDE * (number + 1)
    # The last window of a text may run into the first positions of the next, which are written after it.
    for low in range(0, len(later), windows_at_once):
        starts = later[low : low + windows_at_once]
        out[:, starts[:, None] + np.arange(CONTEXT - STRIDE, CONTEXT)] = _windows(net, windows[starts], STRIDE)
    for low in range(0, len(openings), windows_at_once):
        starts = openings[low : low + windows_at_once]
        at = starts[:, None] + np.arange(CONTEXT)
        inside = at < ends[low : low + windows_at_once, None]
        out[:, at[inside]] = _windows(net, windows[starts], CONTEXT)[:, inside]
    return out[:, :n]


def _windows(net: Network, ids: np.ndarray, scored: int) -> np.ndarray:
    """``attend`` for scoring: probabilities of the last ``scored`` ids of windows.

    Sums are divided once at the end instead of every weight. Products with ones add up short rows
    faster than ``sum`` does.
    """
    read, target = ids[:, :-1], ids[:, -scored:]
    count, length = read.shape
    x = net.embed.take(read, axis=0) + net.place[:length]
    late = x[:, length - scored :].reshape(-1, WIDTH)
    x = x.reshape(-1, WIDTH)
    q, k, v = ((a @ w).reshape(count, -1, w.shape[1]) for a, w in ((late, net.query), (x, net.key), (x, net.value)))
    scores = q @ k.transpose(0, 2, 1)
    np.exp(np.minimum(scores, 60, out=scores), out=scores)
    scores *= np.tri(length, dtype=np.float32)[length - scored :]
    mixture = (scores @ v).reshape(-1, COMPONENTS)
    mixture /= scores.reshape(-1, length) @ np.ones((length, 1), np.float32)
    mixture += net.last.take(read[:, length - scored :].ravel(), axis=0)
    np.exp(np.minimum(mixture, 60, out=mixture), out=mixture)
    ones = np.ones(COMPONENTS, np.float32)
    out = np.empty((2, len(mixture)), np.float32)
    total = mixture @ ones
    np.matmul(mixture, net.begin, out=out[1])
    mixture *= net.emit.take(target.ravel(), axis=0)
    np.matmul(mixture, ones, out=out[0])
    out /= total
    return out.reshape(2, count, scored)


def reused(words: np.ndarray, texts: np.ndarray | None = None) -> np.ndarray:
    """How often each word occurs before its own position in its text; ``texts`` ascend."""
    place = np.arange(len(words))
    texts = np.zeros(len(words), np.int64) if texts is None else texts
    bits = len(words).bit_length()
    both = np.sort(words << bits | place)
    word, order = both >> bits, both & ((1 << bits) - 1)
    text = texts[order]
    same = np.zeros(len(words), bool)
    same[1:] = (word[1:] == word[:-1]) & (text[1:] == text[:-1])
    before = np.empty(len(words), np.int64)
    before[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    return before


def split_words(text: str | bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    data = text.encode("utf-8", "replace") if isinstance(text, str) else text or b""
    return data.lower().split()


#: Key of the token that ends every text; no word is empty.
END_KEY = 0


class Subwords:
    """Subword ids of single words, from a rank file."""

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(a): int(b) for a, b in pairs}
        self.encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={"\n": END})

    def begins_word(self) -> np.ndarray:
        """True for ids that begin a word or end a text; words are encoded with a space before them."""
        begins = np.zeros(END + 1, bool)
        begins[[END, *(i for subword, i in self.ranks.items() if subword.startswith(b" "))]] = True
        return begins

    def ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Subwords of words in a row, and their number by word; line feeds keep the words apart."""
        text = "".join(f" {w.decode('utf-8', 'replace')}\n" for w in words)
        ids = self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.int64)
        ends = np.flatnonzero(ids == END)
        return ids[ids != END], np.diff(ends, prepend=-1) - 1


class Lexicon:
    """Numbers distinct words as they appear; arrays hold the key and the subwords of each number.

    An empty word stands for the end of a text.
    """

    def __init__(self, subwords: Subwords) -> None:
        self.subwords = subwords
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[b""]
        self.keys, self.ids = np.array([END_KEY]), np.array([END])
        self.starts, self.lengths = np.array([0]), np.array([1])

    def read(self, words: list[bytes]) -> np.ndarray:
        """The number of every word."""
        at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.keys)))[::-1]
        if new:
            ids, lengths = self.subwords.ids(new)
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.append(self.lengths, lengths)
            self.ids = np.append(self.ids, ids)
            self.keys = np.append(self.keys, _word_keys(new))
        return at

    def spell(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subwords of numbered words in a row, and the position at which each word begins."""
        lengths = self.lengths[at]
        first = np.cumsum(lengths) - lengths
        return self.ids[np.arange(lengths.sum()) + np.repeat(self.starts[at] - first, lengths)], first


def _words(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Words of texts in a row, an empty one after each text, and the number of words by text."""
    words: list[bytes] = []
    counts = []
    for text in texts.cast(pa.binary()).to_pylist():
        own = split_words(text)
        words += own
        words.append(b"")
        counts.append(len(own) + 1)
    return words, np.array(counts, np.int64)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut where their texts fill ``_PIECE`` bytes; a longer text is a piece of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _PIECE)) + 1
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
            if high > low:
                yield batch.slice(low, high - low)


def _count_words(ranks: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(ranks.value)
        lexicon, uses, pairs = Lexicon(subwords), np.zeros(0, np.int64), []

        def counted() -> pa.RecordBatch:
            used = np.flatnonzero(uses)
            pair, pair_uses = _add_up(*(np.concatenate(x) for x in zip(*pairs)))
            is_pair = np.arange(len(used) + len(pair)) >= len(used)
            first = np.append(lexicon.ids[lexicon.starts[used]], np.zeros(len(pair), np.int64))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(lexicon.keys[used], pair)), pa.array(first, mask=is_pair),
                 pa.array(np.append(uses[used], pair_uses))],
                ["word", "first", "n"],
            )

        for piece in _pieces(batches):
            at = lexicon.read(_words(piece["text"])[0])
            earlier, uses = uses, np.bincount(at, minlength=len(lexicon.keys))
            uses[: len(earlier)] += earlier
            stream = np.append(END, lexicon.spell(at)[0])
            pairs.append(np.unique(stream[:-1] * (END + 1) + stream[1:], return_counts=True))
            if len(lexicon.keys) > _REMEMBERED or sum(len(p) for p, _ in pairs) > 2 * _REMEMBERED:
                yield counted()
                uses, pairs = uses[:0], []
                if len(lexicon.keys) > _REMEMBERED:
                    lexicon = Lexicon(subwords)
        if pairs:
            yield counted()

    return count


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sum of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first)


def _word_keys(distinct: list[bytes]) -> np.ndarray:
    """Hashes of many words at once."""
    ends = np.cumsum([len(w) for w in distinct], dtype=np.int64)
    starts = ends - np.array([len(w) for w in distinct], np.int64)
    return Text(np.frombuffer(b"".join(distinct), np.uint8)).hashes(starts, ends).view(np.int64)


def word_counts(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """Occurrences of every distinct word of column text, and of the end of texts, with the first subword.

    Rows without a first subword count pairs of successive subwords: word is the earlier id times
    ``END + 1`` plus the later one.
    """
    counted = docs.select("text").mapInArrow(_count_words(ranks), "word long, first long, n long")
    return counted.groupBy("word", "first").agg(F.sum("n").alias("n"))


def with_shares(counts: DataFrame) -> DataFrame:
    """Word, n and share: how often each word is the one meant when its first subword begins a word."""
    # One row per subword at most.
    counts = counts.filter("first is not null")
    totals = counts.groupBy("first").agg(F.sum("n").alias("first_n"))
    return counts.join(F.broadcast(totals), "first").select("word", "n", (F.col("n") / F.col("first_n")).alias("share"))


def learn_distributions(net: Network, counts: DataFrame, begins_word: np.ndarray) -> None:
    """Estimate the network's distributions from all successive subwords in ``word_counts``.

    Each pair counts for the distributions that explain it, given what its earlier subword says
    by itself. Tasks add up their pairs, so one row per subword reaches the driver.
    """
    names = [f"c{i}" for i in range(COMPONENTS)]
    alone = attend(net, np.arange(END + 1)[:, None])[0][:, 0]
    model = counts.sparkSession.sparkContext.broadcast((alone, net.emit))

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture, emit = model.value
        explained = np.zeros((END + 1, COMPONENTS))
        for batch in batches:
            before, after = np.divmod(batch["word"].to_numpy(), END + 1)
            order = np.argsort(after, kind="stable")
            before, after, n = before[order], after[order], batch["n"].to_numpy()[order]
            share = mixture[before].astype(float) * emit[after]
            share *= (n / share.sum(axis=1))[:, None]
            subword, start = np.unique(after, return_index=True)
            if len(subword):
                explained[subword] += np.add.reduceat(share, start, axis=0)
        used = np.flatnonzero(explained.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, explained[used].T.copy())], ["subword", *names])

    found = (
        counts.filter("first is null").select("word", "n")
        .mapInArrow(explain, ", ".join(["subword long", *(f"{c} double" for c in names)]))
        .groupBy("subword").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
    )
    if found.empty:
        return
    explained = np.zeros((END + 1, COMPONENTS))
    explained[found["subword"]] = found[names]
    unigram = explained.sum(axis=1) + 0.01
    explained += 50 * (unigram / unigram.sum())[:, None]
    net.emit = (explained / explained.sum(axis=0)).astype(np.float32)
    net.begin = net.emit[begins_word].sum(axis=0)


def _rows(parts: dict[str, np.ndarray]) -> np.ndarray:
    """All attention weights below each other, ``WIDTH`` in a row."""
    return np.concatenate([parts[name].reshape(-1, WIDTH) for name in _ATTENTION])


def train_everywhere(net: Network, docs: DataFrame, ranks: Broadcast) -> None:
    """Go on training the attention weights in all tasks, on windows in proportion to their texts.

    Tasks start from the same weights. Each row of weights becomes the average of what the tasks
    made of it, weighted by the gradients that it met there.
    """
    names = [f"w{i}" for i in range(WIDTH)]
    start = docs.sparkSession.sparkContext.broadcast(vars(net))

    def train_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process shares the broadcast arrays between its tasks.
        own = Network(**start.value)
        for name in _ATTENTION:
            setattr(own, name, getattr(own, name).copy())
        own.squares = {name: squares.copy() for name, squares in own.squares.items()}
        random, subwords = np.random.default_rng(11), Subwords(ranks.value)
        lexicon = Lexicon(subwords)
        length = CONTEXT + 1  # every word has a subword, so as many words fill a window
        for piece in _pieces(batches):
            if len(lexicon.keys) > _REMEMBERED:
                lexicon = Lexicon(subwords)
            words, _ = _words(piece["text"])
            if len(words) < length:
                continue
            drawn = int(len(words) / (CONTEXT * WORDS_PER_TRAINED) + random.random())
            at = random.integers(0, len(words) - length + 1, drawn).tolist()
            ids, first = lexicon.spell(lexicon.read([w for i in at for w in words[i : i + length]]))
            windows = ids[first[::length, None] + np.arange(length)]
            for low in range(0, drawn, BATCH):
                descend(own, windows[low : low + BATCH])
        met = (_rows(own.squares) - _rows(start.value["squares"])).sum(axis=1, dtype=float)
        used = np.flatnonzero(met > 0)
        learned = _rows(vars(own))[used] * met[used, None]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, met[used], *learned.T.copy())], ["row", "met", *names])

    found = (
        docs.select("text").mapInArrow(train_on, ", ".join(["row long", "met double", *(f"{n} double" for n in names)]))
        .groupBy("row").agg(*[F.sum(n).alias(n) for n in ("met", *names)]).toPandas()
    )
    rows = _rows(vars(net))
    rows[found["row"]] = found[names].to_numpy() / found[["met"]].to_numpy()
    low = 0
    for name in _ATTENTION:
        old = getattr(net, name)
        setattr(net, name, rows[low : low + old.size // WIDTH].reshape(old.shape))
        low += old.size // WIDTH


def score_texts(docs: DataFrame, learn_from: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words and one end per text; a NULL text is empty. Both scores are sums of
    decimal logarithms. Without any text to learn from, all words are unknown.
    """
    spark = docs.sparkSession
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    shared_ranks = spark.sparkContext.broadcast(ranks)
    counted = staged(word_counts(learn_from, shared_ranks), "word-counts")
    counts = staged(with_shares(counted), "word-shares")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The end of texts comes first: every text has one.
    frequent = counts.orderBy(F.col("word") != END_KEY, F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas().sort_values("word")
    subwords = Subwords(ranks)
    sample = training_sample(learn_from, TRAINING_DOCUMENTS).select("text").toPandas()["text"]
    lexicon = Lexicon(subwords)
    sequences = [lexicon.spell(lexicon.read([*split_words(text), b""]))[0] for text in sample]
    net = train(sequences, subwords.begins_word())
    learn_distributions(net, counted, subwords.begins_word())
    train_everywhere(net, learn_from, shared_ranks)
    net.squares = {}
    model = spark.sparkContext.broadcast(
        (vars(net), *(frequent[c].to_numpy(t) for c, t in (("word", np.int64), ("n", np.int64), ("share", float))))
    )
    unit = total + 0.1 * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, common, common_n, common_share = model.value
        net, subwords = Network(**weights), Subwords(shared_ranks.value)
        lexicon, seen, share = Lexicon(subwords), np.zeros(0, np.int64), np.zeros(0)

        def known_of(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Counts and shares of frequent words, 0 for others."""
            if not len(common):
                return np.zeros(len(key), np.int64), np.zeros(len(key))
            at = np.minimum(np.searchsorted(common, key), len(common) - 1)
            return np.where(common[at] == key, common_n[at], 0), np.where(common[at] == key, common_share[at], 0.0)

        for piece in _pieces(batches):
            if len(lexicon.keys) > _REMEMBERED:
                lexicon, seen, share = Lexicon(subwords), seen[:0], share[:0]
            words, tokens = _words(piece["text"])
            at = lexicon.read(words)
            new_seen, new_share = known_of(lexicon.keys[len(seen) :])
            seen, share = np.append(seen, new_seen), np.append(share, new_share)
            ends = np.cumsum(tokens)
            opens, last = ends - tokens, ends - 1  # the first token of each text, and its end
            ids, first = lexicon.spell(at)
            p, begin = subword_probabilities(net, np.append(END, ids), first[opens]).astype(np.float64)
            # A word is known to begin at its first subword, and has to end before the next word.
            starts, follows = p[first] / begin[first], np.append(begin[first[1:]], 1.0)
            follows[last] = 1.0
            by_word = np.add.reduceat(np.log(p), first) + np.log(follows / begin[first])
            text = np.repeat(np.arange(len(tokens)), tokens)
            read = np.arange(len(at)) - opens[text]
            reuse = REUSE / (read + REUSE_WORDS)
            # The probability of a word is ``fixed`` and ``by_share`` times its share.
            fixed = (1 - reuse * read) * (1 - WORD_SHARE) * np.exp(np.maximum(by_word, -690)) + reuse * reused(at, text)
            by_share = (1 - reuse * read) * WORD_SHARE * starts
            n = seen[at]
            known = n > 0
            rare = ~known
            rare[last] = False
            base = np.where(known, np.log((n + 0.1) / unit), 0.0)
            mixed = np.where(rare, 0.0, np.log(fixed + by_share * share[at]))
            bounds = np.append(0, np.cumsum(np.add.reduceat(rare, opens, dtype=np.int64)))
            rest = pa.StructArray.from_arrays(
                [pa.array(x[rare]) for x in (lexicon.keys[at], fixed, by_share)], ["word", "fixed", "by_share"]
            )
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], pa.array(tokens), pa.array(np.add.reduceat(known, opens, dtype=np.int64)),
                 *(pa.array(np.add.reduceat(x, opens) / np.log(10)) for x in (base, mixed)), pa.array(~known[last]),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rest)],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "no_end", "rare"],
            )

    id_type = dict(docs.dtypes)["doc_id"]
    scored = staged(
        docs.select("doc_id", "text")
        .mapInArrow(score, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, no_end boolean, rare array<struct<word: long, fixed: double, by_share: double>>")
        .withColumn("row", F.monotonically_increasing_id()),
        "language-scores",
    )
    # Words beyond the frequent ones meet their counts in a join.
    token = lambda n: F.log10((F.coalesce(n, F.lit(0)) + 0.1) / F.lit(float(unit)))
    rest = (
        scored.select("row", F.inline("rare")).join(counts, "word", "left")
        .groupBy(F.col("row").alias("rare_row"))
        .agg(
            F.sum(token(F.col("n"))).alias("rare_base"), F.count("n").alias("rare_known"),
            F.sum(F.log10(F.col("fixed") + F.col("by_share") * F.coalesce("share", F.lit(0.0)))).alias("rare_score"),
        )
    )
    return scored.join(rest, F.col("row") == F.col("rare_row"), "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_base", F.lit(0.0)) + F.when(F.col("no_end"), token(F.lit(0))).otherwise(0.0)).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document; a tenth of the documents is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    outside = held_out(F.col("doc_id"), 10, 0)
    scores = score_texts(docs, docs.filter(~outside), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return scores.select("doc_id", outside.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

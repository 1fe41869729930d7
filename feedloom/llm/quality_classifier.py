"""Supervised quality classifier on subword embeddings.

Every word, word pair and character n-gram has a learned vector in a hashed table. A document
is the average of its vectors, and a softmax over two classes judges it. Averaging and the
output layer are both linear, so for scoring they collapse into one number per table row, and
a document's score needs one lookup per feature.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.hashing import mix, shingles, words
from feedloom.llm.language_id import training_sample
from feedloom.llm.tables import held_out, table

BUCKETS = 1 << 17
DIMENSIONS = 8
CHARACTER_NGRAMS = (3, 4)
#: The model learns from about this many labelled documents, picked by a hash of their id.
TRAINING_DOCUMENTS = 5_000
EPOCHS = 8
LEARNING_RATE = 0.5


def features(text: str | None) -> np.ndarray:
    """Table rows of a text's words, word pairs and n-grams of bytes; never empty.

    A word that repeats the one before it gives the same feature whatever the word is.
    """
    parsed, starts, ends = words(text)
    word = parsed.hashes(starts, ends)
    pairs = np.where(word[1:] == word[:-1], np.uint64(1), shingles(word, 2)) if len(word) > 1 else word[:0]
    found = [np.array([len(word).bit_length()], np.uint64), word, mix(pairs)]
    positions = np.arange(len(parsed.data))
    for n in CHARACTER_NGRAMS:
        if len(positions) >= n:
            found.append(parsed.hashes(positions[: len(positions) - n + 1], positions[: len(positions) - n + 1] + n))
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)


def train(texts: list[str | None], labels: list[int], seed: int = 7) -> np.ndarray:
    """Contribution of every table row to the log-odds of label 1; the last entry is the bias."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    documents = []
    for text in texts:
        rows, counts = np.unique(features(text), return_counts=True)
        documents.append((rows.astype(np.int32), (counts / counts.sum()).astype(np.float32)))
    steps, done = max(1, EPOCHS * len(documents)), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(documents)):
            rows, share = documents[i]
            hidden = share @ vectors[rows]
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            rate = np.float32(LEARNING_RATE * (1 - done / steps))
            change = output @ error
            output -= rate * np.outer(hidden, error)
            bias -= rate * 0.1 * error
            # Rows are distinct here, so plain assignment adds up every change.
            vectors[rows] -= rate * len(rows) ** 0.5 * share[:, None] * change
            done += 1
    direction = output[:, 1] - output[:, 0]
    return np.append(vectors @ direction, bias[1] - bias[0]).astype(np.float32)


def score(docs: DataFrame, contributions: np.ndarray) -> DataFrame:
    """The probability of label 1 for every row's whole text; NULL counts as empty."""
    model = docs.sparkSession.sparkContext.broadcast(contributions)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [float(model.value[features(t)].mean() + model.value[-1]) for t in batch["text"].to_pylist()]
            scores = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {id_type}, score double")


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out of training.

    With labels of one class or none, the model is that class's share, near 0, 1 or one half.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    outside = held_out(F.col("doc_id"), 3, 1)
    labels = table(spark, folder, "labels").filter(~outside & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    # The sample's size is bounded, so it may be broadcast to pick its texts from the documents.
    sample = docs.join(F.broadcast(training_sample(labels, TRAINING_DOCUMENTS)), "doc_id").toPandas().sort_values("doc_id")
    model = train(sample["text"].tolist(), sample["quality"].astype(int).tolist())
    return score(docs, model).select(
        "doc_id", outside.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )

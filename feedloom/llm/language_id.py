"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.hashing import mix
from feedloom.llm.tables import held_out, table

NGRAMS = (1, 2, 3)
BUCKETS = 1 << 16
SMOOTHING = 0.5
UNDETERMINED = "und"
#: N-grams looked up at once, which bounds the memory that a very long text takes.
CHUNK = 1 << 18


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of all character n-grams of a text in lower case."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found, gram = [], np.zeros(len(points), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        if len(points) < n:
            break
        gram = gram[: len(points) - n + 1] * np.uint64(1_000_003) + points[n - 1 :] + np.uint64(1)
        if n in NGRAMS:
            found.append(mix(gram) % np.uint64(BUCKETS))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, np.ndarray] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            seen = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            seen += np.bincount(ngram_buckets(text or ""), minlength=BUCKETS)
        for lang, seen in counts.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used, "n": seen[used]})


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log-probability of every bucket (rows) in each of them.

    ``labelled`` has columns lang and text; the executors count, and the driver receives one
    number per language and bucket.
    """
    counts = (
        labelled.filter("lang is not null")
        .select("lang", "text")
        .mapInArrow(_count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    langs = sorted(counts["lang"].unique())
    table_ = np.full((BUCKETS, len(langs)), SMOOTHING)
    table_[counts["bucket"].to_numpy(int), counts["lang"].map({k: i for i, k in enumerate(langs)}).to_numpy(int)] += counts["n"]
    return langs, np.log(table_ / table_.sum(axis=0)).astype(np.float32)


def predict(docs: DataFrame, langs: list[str], log_probability: np.ndarray) -> DataFrame:
    """Add lang_pred and score (the language's posterior) to columns doc_id and text.

    Texts that are NULL or have no letter are ``und`` with score 0, as is everything if no
    labelled document was there to learn from.
    """
    model = docs.sparkSession.sparkContext.broadcast(log_probability)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch["text"].to_pylist():
                if not langs or text is None or not any(map(str.isalpha, text)):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                found = ngram_buckets(text)
                total = sum(model.value[found[i : i + CHUNK]].sum(axis=0, dtype=np.float64) for i in range(0, len(found), CHUNK))
                best = int(total.argmax())
                names.append(langs[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, lang_pred string, score double")


def training_sample(labelled: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of doc_id; all rows if there are fewer."""
    rows = labelled.count()
    if rows <= most:
        return labelled
    return labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * most / rows))


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    outside = held_out(F.col("doc_id"), 5, 0)
    model = train(docs.filter(~outside & F.col("lang").isNotNull()))
    return predict(docs, *model).select("doc_id", outside.alias("held_out"), "lang_pred", "score")

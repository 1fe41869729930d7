"""Rule-based quality filter whose cut-offs adapt to each language and source.

Fixed cut-offs punish languages with long words or sources with many symbols. Here every
(language, source) group gets its own fences, read from quantile sketches of its documents.
Few documents say little about their group, so its fences widen towards those of its language
and of the corpus, the more the smaller it is. Sketches merge, so the wider fences need no other
pass over the texts. All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.tables import BETWEEN_WORDS, WORD, let, staged, table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: With so many documents, a group's fences lie halfway between its own and wider ones.
HALF_WIDENED = 200
#: A fence lies this many interquartile ranges outside the quartiles ...
FENCE_RANGES = 3.0
#: ... and at least this far, so that groups of nearly equal documents keep their outliers.
RATIOS = {"symbols": 0.03, "word_length": 2.0, "repeats": 0.3, "duplicate_lines": 0.5}
#: Ratios that also have a lower fence.
TWO_SIDED = {"word_length"}


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text.

    Windows are sorted by a 64-bit hash, so equal ones become neighbours in O(n log n) whatever
    the text's length.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("start")),
    )

    def repeated(s: Column) -> Column:
        again = F.filter(s, lambda x, i: (F.get(s, i - 1)["hash"] == x["hash"]) | (F.get(s, i + 1)["hash"] == x["hash"]))
        return F.sort_array(F.transform(again, lambda x: x["start"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        )

    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(let(let(F.sort_array(windows), repeated), covered))


def text_metrics(text: Column) -> Column:
    """Struct of the counts that the rules use; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return let(
        F.array_remove(F.split(text, BETWEEN_WORDS), ""),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]", "")))
            .cast("long")
            .alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )


def base_failed(m: Column) -> Column:
    """Too short for any group, or mostly repetition."""
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words)


def _ratios(m: Column) -> dict[str, Column]:
    words = F.greatest(m.n_words, F.lit(1))
    return {
        "symbols": m.n_symbols / F.greatest(m.word_chars, F.lit(1)),
        "word_length": m.word_chars / words,
        "repeats": m.n_repeat_words / words,
        "duplicate_lines": m.n_dup_lines / F.greatest(m.n_lines, F.lit(1)),
    }


def group_fences(measured: DataFrame) -> DataFrame:
    """One row per (lang, source) with the lower and upper fence of every ratio.

    ``measured`` has columns lang, source and metrics; documents that fail the base rules
    don't shape the fences. Groups are sketched once; wider groups merge those sketches.
    """
    m = F.col("metrics")
    sketches = (
        measured.filter(~base_failed(m))
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(r.cast("double")).alias(k) for k, r in _ratios(m).items()])
    )
    merged = lambda: [F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in RATIOS]]
    by_lang = sketches.groupBy("lang").agg(*merged())
    overall = sketches.agg(*merged())

    def packed(df: DataFrame, name: str) -> DataFrame:
        keys = [c for c in df.columns if c in ("lang", "source")]
        return df.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.struct("n", *RATIOS).alias(name))

    own, lang, all_ = packed(sketches, "own"), packed(by_lang, "wide"), packed(overall, "corpus")
    together = own.join(lang, F.col("own_lang").eqNullSafe(F.col("wide_lang"))).join(F.broadcast(all_))  # one row

    def fence(ratio: str, group: str) -> tuple[Column, Column]:
        q = lambda p: F.kll_sketch_get_quantile_double(F.col(f"{group}.{ratio}"), F.lit(p))
        reach = F.greatest(F.lit(RATIOS[ratio]), FENCE_RANGES * (q(0.75) - q(0.25)))
        return q(0.25) - reach, q(0.75) + reach

    fences = []
    for k in RATIOS:
        low, high = fence(k, "corpus")
        for group in ("wide", "own"):
            share = HALF_WIDENED / (HALF_WIDENED + F.col(f"{group}.n"))
            own_low, own_high = fence(k, group)
            low = own_low - share * F.greatest(own_low - low, F.lit(0.0))
            high = own_high + share * F.greatest(high - own_high, F.lit(0.0))
        fences += [low.alias(f"{k}_low"), high.alias(f"{k}_high")]
    return together.select(F.col("own_lang").alias("fence_lang"), F.col("own_source").alias("fence_source"), *fences)


def judge(measured: DataFrame) -> DataFrame:
    """Add base_failed and kept to a stored frame with columns lang, source and metrics."""
    m = F.col("metrics")
    inside = F.lit(True)
    for k, r in _ratios(m).items():
        inside &= r <= F.col(f"{k}_high")
        if k in TWO_SIDED:
            inside &= r >= F.col(f"{k}_low")
    fences = group_fences(measured)
    return (
        measured.join(
            fences,
            F.col("lang").eqNullSafe(F.col("fence_lang")) & F.col("source").eqNullSafe(F.col("fence_source")),
            "left",
        )
        .withColumn("base_failed", base_failed(m))
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .drop(*fences.columns)
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their columns unchanged.

    The input needs columns text, lang and source and may have any others. NULL language or
    source is a group of its own; repeated rows are judged alike; an empty table stays empty.
    """
    measured = staged(
        docs.select(F.struct("*").alias("document"), "lang", "source", text_metrics(F.col("text")).alias("metrics")),
        "quality-metrics",
    )
    return judge(measured).filter("kept").select("document.*")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = table(spark, folder, "documents")
    measured = staged(
        docs.select("doc_id", "lang", "source", text_metrics(F.col("text")).alias("metrics")), "quality-metrics"
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge(measured).select("doc_id", *[f"metrics.{c}" for c in counts], "base_failed", "kept")

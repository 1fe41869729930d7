"""Small corpora that the tests build; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, first_doc string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "un", "sá"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def corpus(seed: int = 1) -> list[tuple]:
    """Texts with copies, near copies, shared lines, NULLs, blanks and a column of a clashing name."""
    rng = random.Random(seed)
    shared, texts = sentence(rng, 60), [None, "", " \n\t ", "A", "one two", "!!! ??", "x" * 450, "ab " * 400]
    for i in range(40):
        text = "\n".join(sentence(rng, rng.randint(3, 50)) for _ in range(rng.randint(1, 5)))
        texts.append(text)
        if i % 5 == 0:
            words = text.split(" ")
            words[rng.randrange(len(words))] = "Edited"
            texts += [text, " ".join(words), f"{text}\n{shared}", f"{shared.upper()} {i}"]
    rng.shuffle(texts)
    return [(i * 3, t, "en" if i % 7 else None, ("a", "b", None)[i % 3], len(t or ""), "clash") for i, t in enumerate(texts)]


def documents(spark, rows=None):
    return spark.createDataFrame(corpus() if rows is None else rows, SCHEMA).repartition(3)

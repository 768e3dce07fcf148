"""Small made-up documents for the corpus tests: copies, near copies, odd and empty texts."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, size string, score string"
WORDS = "stone river cloud lamp table green quick north seven paper salt wind glass iron field maple".split()


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(words))


def documents(spark, texts, sources=None):
    """Documents with ids from 0, some nulls and extra columns named like the operators' own."""
    sources = sources or [None if i % 7 == 3 else f"s{i % 3}" for i in range(len(texts))]
    rows = [(i, t, None, s, None, -1, "extra", None) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    long = prose(1, 400)
    words = long.split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in (5, 90, 200, 301)]
    return [
        None, "", " \t\n\x0b\x0c\r", "one", "One ", "two words", "a b c", "A  b\nc", "123 456", " ", "Ünï cödé ß \U0001f600",
        long, long, long.replace(" ", "\n"), long + " ", *near, *(prose(s) for s in range(2, 30)), "x" * 50_000, "7 " * 20_000,
    ]

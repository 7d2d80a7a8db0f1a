"""Small corpora that tests build: ordinary texts beside odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, rep string, tag string"


def words(n: int, seed: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeéß") for _ in range(3)) + str(rng.randrange(vocabulary)) for _ in range(n)]


def odd_documents() -> list[tuple]:
    """Null, empty and blank texts, copies, near copies, shared passages, a repeated row, a very long text."""
    base, shared = words(120, 1), words(30, 2)
    texts = [" ".join(base), " ".join(base), " ".join(base[:115] + ["changed"] + base[116:]), None, "", " \n\t ", "one two", "One two",
             " ".join(words(40, 3) + shared + words(40, 4)), " ".join(words(10, 5) + shared), "\n".join(shared[:20]),
             " ".join(["again"] * 60), " ".join(words(30_000, 6, 10**6)), "... !!! 123", "a b \x0b c"]
    texts += [" ".join(base[:110] + words(10, 50 + k)) for k in range(6)]
    rows = [(k, t, "en" if k % 3 else None, (None, "b", "a")[k % 3], len(t or ""), k, "x", None) for k, t in enumerate(texts)]
    return [*rows, rows[0], rows[8]]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()

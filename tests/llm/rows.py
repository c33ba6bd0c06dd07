"""Small document tables made up for the tests, odd rows included, and a reader for real ones."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Made up: nulls, blanks only, one character, a very long word, control characters, repeated text.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "\t a \x0b\n A\x0c \r\n",
    "w" * 50_000,
    "same words " * 400,
    "one two three four five six seven eight nine ten eleven",
    "one two three four five six seven eight nine ten eleven",
    "ÄÖ é ñ 漢字 🙂   x y",
    "A $5 | <b> &amp; 100% ## **",
]


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """Documents 0, 1, 2, ... with these texts."""
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    rows = [(i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_texts(n: int, seed: int = 1, vocabulary: int = 300) -> list[str]:
    """Random texts of made-up words in several lines."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(vocabulary)]
    return ["\n".join(" ".join(rng.choices(words, k=rng.randint(3, 30))) for _ in range(rng.randint(1, 8))) for _ in range(n)]


def clashing(docs: DataFrame) -> DataFrame:
    """``docs`` with more columns, named like ones that operators add."""
    from pyspark.sql import functions as F

    names = ["size", "shard", "slot", "n_words", "kept", "component_id", "target", "rounds", "key", "word", "n", "words", "of", "draw", "below"]
    return docs.withColumns({name: F.lit("own") for name in names})

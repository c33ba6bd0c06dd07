"""Quality rules for documents.

Plain counts reject short and repetitive documents. The others are judged by
how much likelier their character n-grams are under trusted documents than
under the whole corpus, per n-gram, so that length does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import (
    GRAM_CODES,
    encoded,
    gram_codes,
    numbered,
    pieces,
    split_words,
    sums_between,
    text_bounds,
    window_hashes,
    word_hashes,
)
from fareline.operators.lookups import sized_broadcast

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Least mean log-likelihood ratio per n-gram of a kept document.
LEAST_RATIO = -0.5
#: Added to every n-gram count, so that rare n-grams say little.
SMOOTHING = 1.0

RULES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double"
)

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def count_grams(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """n-gram counts of all documents and of the trusted ones, once per task."""
    total = np.zeros((2, GRAM_CODES), dtype=np.int64)
    for batch in rows:
        for trusted, texts in batch.groupby("trusted")["text"]:
            raw = encoded(texts.tolist())
            for piece in pieces(raw):
                codes = gram_codes(np.frombuffer(b" ".join(raw[piece]), np.uint8))
                total[int(trusted)] += np.bincount(codes, minlength=GRAM_CODES)
    code = np.flatnonzero(total.any(axis=0))
    yield pd.DataFrame({"code": code, "n_all": total[:, code].sum(axis=0), "n_trusted": total[1, code]})


def gram_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log of each hashed n-gram's probability in trusted documents over that in all.

    ``trusted(doc_id)`` names the trusted documents. Without any, all ratios are 0.
    """
    marks = sized_broadcast(trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True)))
    marked = docs.join(marks, "doc_id", "left").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    counts = (
        marked.mapInPandas(count_grams, "code long, n_all long, n_trusted long")
        .groupBy("code")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_trusted").alias("n_trusted"))
        .toPandas()
    )
    table = np.zeros((2, GRAM_CODES))
    table[:, counts["code"].astype(int)] = counts[["n_all", "n_trusted"]].to_numpy(float).T
    if not table[1].any():
        return np.zeros(GRAM_CODES)
    corpus = (table[0] + SMOOTHING) / (table[0] + SMOOTHING).sum()
    prior = SMOOTHING * GRAM_CODES * corpus
    return np.log((table[1] + prior) / (table[1] + prior).sum() / corpus)


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(texts: list[str | None], ratios: np.ndarray) -> pd.DataFrame:
    """The counts of ``RULES`` and the mean log ratio per n-gram of each text."""
    out = []
    raw = encoded(texts)
    for piece in pieces(raw):
        own = raw[piece]
        words = split_words(own)
        start, end = text_bounds(own)
        n = len(own)
        inside = sums_between((words.data & 0xC0 != 0x80), start, end)
        blanks = end - start - np.bincount(words.owner, words.end - words.start, minlength=n)
        windows, at = window_hashes(word_hashes(words), words.owner, 3)
        keys = windows + numbered(n, 3)[words.owner[at]]  # equal windows of other texts differ
        order = np.argsort(keys)
        same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
        repeated = np.zeros(len(words.owner) + 2, dtype=bool)
        for k in range(3):
            repeated[at[order[same]] + k] = repeated[at[order[same + 1]] + k] = True
        grams = np.maximum(end - start - 2, 0)
        gain = sums_between(ratios[gram_codes(words.data)], start, start + grams)
        out.append(
            pd.DataFrame(
                {
                    "n_words": words.counts,
                    "word_chars": (inside - blanks).astype(np.int64),
                    "n_symbols": sums_between(_IS_SYMBOL[words.data], start, end).astype(np.int64),
                    "n_dup_lines": [duplicate_lines(t) for t in own],
                    "n_repeat_words": np.bincount(words.owner[repeated[:-2]], minlength=n),
                    "ratio": gain / np.maximum(grams, 1),
                }
            )
        )
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame(columns=[c.split()[0] for c in RULES.split(", ")])


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``RULES`` in ``rules``, and ``base_failed`` and ``kept``.

    A null text counts as empty, has no words and is rejected. Every document
    is judged alike, whatever rows repeat it.
    """
    table = docs.sparkSession.sparkContext.broadcast(gram_ratios(docs, trusted))

    def measured(text: pd.Series) -> pd.DataFrame:
        return measure(text.tolist(), table.value)

    rules = docs.withColumn("rules", F.pandas_udf(measured, RULES)("text"))
    failed = F.expr(
        f"rules.n_words < {MIN_WORDS} OR 100 * rules.n_repeat_words > {MAX_REPEAT_PERCENT} * rules.n_words"
    )
    return rules.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rules.ratio") >= LEAST_RATIO)
    )

"""The languages of each document, as proportions of its words.

A document is taken as a mixture: each word comes from one language, with
likelihoods from character n-grams. Expectation-maximisation estimates the
proportions. A language is in a document's set only if it raises the document's
log-likelihood by more than a penalty that grows with its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import GRAM_CODES, encoded, gram_codes, pieces, split_words

#: Labelled documents used for each language; above it a fixed sample by hash.
TRAINING_DOCUMENTS = 4000
SMOOTHING = 0.1
STEPS = 6
TINY = np.float32(1e-37)
NO_LANGUAGE = "und"



def count_grams(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """n-gram counts by language, once per task."""
    totals: dict[str, np.ndarray] = {}
    for batch in rows:
        for lang, texts in batch.groupby("lang")["text"]:
            total = totals.setdefault(lang, np.zeros(GRAM_CODES, dtype=np.int64))
            raw = encoded([t.lower() for t in texts if t])
            for piece in pieces(raw):
                total += np.bincount(gram_codes(split_words(raw[piece]).data), minlength=GRAM_CODES)
    for lang, total in totals.items():
        code = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "code": code, "n": total[code]})


def gram_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """``(languages, log-probability of each hashed n-gram by language)`` from ``labelled(doc_id, text, lang)``.

    Rows without a language are left out. Each language uses all its rows, or
    beyond ``TRAINING_DOCUMENTS`` about that many, chosen by a hash.
    """
    known = labelled.where("lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((0, GRAM_CODES))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, TRAINING_DOCUMENTS / n))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = (
        chosen.select("text", "lang")
        .mapInPandas(count_grams, "lang string, code long, n long")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    langs = sorted(sizes)
    table = np.full((len(langs), GRAM_CODES), SMOOTHING)
    table[counts["lang"].map(langs.index).to_numpy(int), counts["code"].to_numpy(int)] += counts["n"].to_numpy(float)
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _totals(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (languages x words) over each text's words; no count is 0."""
    return np.add.reduceat(values, np.cumsum(counts) - counts, axis=-1)


def _fit(likelihood: np.ndarray, counts: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions after some EM steps from ``share``, and each text's log-likelihood under them."""
    for _ in range(STEPS):
        part = likelihood * np.repeat(share, counts, axis=1)
        part /= part.sum(axis=0) + TINY
        share = _totals(part, counts) / counts
    total = (likelihood * np.repeat(share, counts, axis=1)).sum(axis=0)
    return share, _totals(np.log(total + TINY), counts)


def mixtures(likelihood: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Language proportions (languages x texts) from words' likelihoods (languages x words).

    ``counts`` holds each text's number of words, at least 1. More languages
    must raise a text's log-likelihood by half the log of its word count each.
    A text that one language explains that well has only that language. From
    the others' sets the smallest language goes as long as the penalty outweighs it.
    """
    langs, n = len(likelihood), len(counts)
    share, value = _fit(likelihood, counts, np.full((langs, n), 1.0 / langs, dtype=np.float32))
    penalty = 0.5 * np.log(np.maximum(counts, 2))
    alone = _totals(np.log(likelihood + TINY), counts)
    single = value - alone.max(axis=0) < penalty * (langs - 1)
    share[:, single] = np.arange(langs)[:, None] == alone[:, single].argmax(axis=0)
    left = np.flatnonzero(~single)
    while len(left):
        left = left[(share[:, left] > 0).sum(axis=0) > 1]
        if not len(left):
            break
        fewer = share[:, left]
        fewer[np.where(fewer > 0, fewer, np.inf).argmin(axis=0), np.arange(len(left))] = 0
        fewer /= fewer.sum(axis=0)
        own = np.zeros(n, dtype=bool)
        own[left] = True
        fewer, now = _fit(likelihood[:, np.repeat(own, counts)], counts[left], fewer)
        better = value[left] - now < penalty[left]
        left = left[better]
        share[:, left], value[left] = fewer[:, better], now[better]
    return share


def identify(texts: list[str | None], langs: list[str], model: np.ndarray) -> pd.DataFrame:
    """Each text's main language, its proportion, and all languages of its set."""
    out = []
    raw = encoded([t.lower() if t else t for t in texts])
    spoken = [bool(langs) and bool(t) and any(map(str.isalpha, t)) for t in texts]
    for piece in pieces(raw):
        words = split_words(raw[piece])
        full = np.flatnonzero(words.counts)
        share = np.zeros((len(langs), len(words.counts)))
        if langs and len(full):
            codes = np.append(gram_codes(words.data), 0)  # the last bound is one past the end
            # n-grams from the blank before a word to the blank after it
            bounds = np.stack([words.start - 1, words.end - 1], axis=1).ravel()
            scores = np.stack([np.add.reduceat(row[codes], bounds)[::2] for row in model])
            scores = np.exp(np.maximum(scores - scores.max(axis=0), -30))
            share[:, full] = mixtures(scores, words.counts[full])
        for has_letter, own in zip(spoken[piece], share.T, strict=True):
            if has_letter:
                found = [langs[k] for k in np.argsort(-own, kind="stable") if own[k] > 0]
                out.append((found[0], min(float(own.max()), 1.0), found))
            else:
                out.append((NO_LANGUAGE, 0.0, []))
    return pd.DataFrame(out, columns=["lang", "share", "langs"])


def language_of(labelled: DataFrame, text: str | Column = "text") -> Column:
    """A column ``struct(lang, share, langs)`` for a text column, learned from ``labelled``.

    ``lang`` is ``und`` for null texts, texts without a letter, and if no
    labelled row has a language.
    """
    langs, model = gram_model(labelled)
    held = labelled.sparkSession.sparkContext.broadcast((langs, model))

    def identified(texts: pd.Series) -> pd.DataFrame:
        return identify(texts.tolist(), *held.value)

    return F.pandas_udf(identified, "lang string, share double, langs array<string>")(text)

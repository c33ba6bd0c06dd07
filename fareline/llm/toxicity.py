"""Toxic passages in documents, and how likely each document is toxic.

Texts are read as tokens: words without the punctuation around them, symbols, and
short character sequences in scripts that set no blanks between words. Each token
and each stem has a log-odds score of toxic against clean documents, with a
Dirichlet prior that holds its share of the whole corpus. A token counts with its
own score where that is known to differ from its stem's, else with the stem's. A
linear scan finds every maximal run of tokens with the highest total score. How high the best
run of a clean text gets follows an extreme-value distribution in the number of
tokens; a document's best run is judged by that distribution.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import BLANKS, mix, pieces
from fareline.operators.lookups import sized_broadcast

#: Words share a stem if their first letters agree: this many characters.
STEM_LETTERS = 5
#: Characters of a token and of its stem in scripts without blanks between words.
GRAM, GRAM_STEM = 3, 2
UNSPACED_SCRIPTS = ("CJK", "IDEOGRAPHIC", "HIRAGANA", "KATAKANA", "HALFWIDTH KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")
#: Hashed tokens have the codes below this number and hashed stems as many above.
CODES = 1 << 20
#: Weight of the prior, as a share of the tokens of the smaller class.
PRIOR_SHARE = 0.3
#: Log-odds of fewer standard errors than this count as none.
LEAST_ERRORS = 3.0
#: A passage is reported if a clean text of that length has one as high this rarely.
SIGNIFICANCE = 0.01
#: Labelled documents of each class that fit the extreme-value distribution, by hash: about this many at most.
CALIBRATION_DOCUMENTS = 5000

PUNCTUATION, BLANK, LETTER, UNSPACED, SYMBOL = range(5)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """What each character is, by code point."""
    kinds = np.full(0x110000, SYMBOL, dtype=np.uint8)
    for code in range(0x40000):
        group = unicodedata.category(chr(code))
        if group[0] in "LMN":
            kinds[code] = UNSPACED if unicodedata.name(chr(code), "").startswith(UNSPACED_SCRIPTS) else LETTER
        elif group not in ("So", "Cn", "Co"):
            kinds[code] = PUNCTUATION
    kinds[0xFE00:0xFE10] = PUNCTUATION  # they only choose how the symbol before them looks
    kinds[list(BLANKS)] = BLANK
    return kinds


@dataclass
class Tokens:
    """Tokens of several texts: hashed token and stem, whose it is, and which word between blanks it stands in."""

    code: np.ndarray
    stem: np.ndarray
    owner: np.ndarray
    word: np.ndarray
    counts: np.ndarray


def split_tokens(texts: list[str]) -> Tokens:
    """All tokens of ``texts``, in order."""
    data = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = _kinds()[data]
    first = np.concatenate([[0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1])
    last = np.append(first[1:], len(data))
    kind = kinds[first]
    n = np.where(kind == LETTER, 1, np.where(kind >= UNSPACED, last - first, 0))
    start = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    last, kind = np.repeat(last, n), np.repeat(kind, n)
    end = np.where(kind == LETTER, last, np.minimum(last, start + np.where(kind == SYMBOL, 1, GRAM)))
    stem_end = np.minimum(end, start + np.where(kind == LETTER, STEM_LETTERS, GRAM_STEM))

    # Differences of one running sum of powers give the hash of any stretch of characters.
    power = np.cumprod(np.full(len(data), _BASE, dtype=np.uint64))
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(data * power)])
    back = np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), dtype=np.uint64))[start]
    code, stem = ((mix((total[e] - total[start]) * back) % np.uint64(CODES)).astype(np.int64) for e in (end, stem_end))

    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    owner = np.searchsorted(begins, start, side="right") - 1
    words = np.concatenate([[0], np.cumsum((kinds[1:] != BLANK) & (kinds[:-1] == BLANK))])
    word = words[start] - words[begins[owner] - 1] - 1
    return Tokens(code, stem + CODES, owner, word, np.bincount(owner, minlength=len(texts)))


def lowered(texts: list[str | None]) -> list[str]:
    return [t.lower() if t else "" for t in texts]


def count_tokens(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many documents hold each token and stem: all, toxic and clean ones (``toxic`` 1, 0 or null), once per task.

    A document counts once for a token, so that one that repeats a word does not decide its score.
    """
    total = np.zeros((3, 2 * CODES), dtype=np.int64)
    stem = np.arange(2 * CODES)
    stem[:CODES] = 0
    for batch in rows:
        for toxic, own in batch.groupby(batch["toxic"].fillna(-1))["text"]:
            texts = lowered(own.tolist())
            for piece in pieces(texts):
                tokens = split_tokens(texts[piece])
                np.maximum.at(stem, tokens.code, tokens.stem)
                held = np.concatenate([tokens.owner * 2 * CODES + c for c in (tokens.code, tokens.stem)])
                counts = np.bincount(np.unique(held) % (2 * CODES), minlength=2 * CODES)
                total[0] += counts
                if toxic >= 0:
                    total[1 if toxic else 2] += counts
    code = np.flatnonzero(total[0])
    n_all, n_toxic, n_clean = total[:, code]
    yield pd.DataFrame({"code": code, "stem": stem[code], "n_all": n_all, "n_toxic": n_toxic, "n_clean": n_clean})


@dataclass
class Model:
    """Token and stem scores, and what turns the best run's score into a probability."""

    scores: np.ndarray
    rate: float = 1.0
    size: float = 1.0
    toxic_share: float = 0.0
    shape: float = 1.0


def best_runs(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs ``(first, end, score)``, in one pass over the scores.

    No run can grow or shrink without losing score, and runs do not overlap.
    """
    runs: list[tuple[int, int, float, float]] = []  # first, end, total before, total after
    total = 0.0
    last = -1
    for at in np.flatnonzero(scores > 0).tolist():
        total += float(scores[last + 1 : at].sum())
        before, total = total, total + float(scores[at])
        last = at
        first, end, after = at, at + 1, total
        while True:
            k = len(runs) - 1
            while k >= 0 and runs[k][2] >= before:
                k -= 1
            if k < 0 or runs[k][3] >= after:
                break
            first, before = runs[k][0], runs[k][2]
            del runs[k:]
        runs.append((first, end, before, after))
    return [(a, b, y - x) for a, b, x, y in runs]


def scan(texts: list[str | None], scores: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Each text's number of tokens and maximal scoring runs, these as ``(first word, end, score)``."""
    raw = lowered(texts)
    for piece in pieces(raw):
        tokens = split_tokens(raw[piece])
        own = scores[tokens.code]
        own = np.where(np.isnan(own), scores[tokens.stem], own)
        ends = np.cumsum(tokens.counts)
        for n, end in zip(tokens.counts.tolist(), ends.tolist(), strict=True):
            word = tokens.word[end - n : end]
            yield n, [(int(word[a]), int(word[b - 1]) + 1, score) for a, b, score in best_runs(own[end - n : end])]


def chance(n: np.ndarray, best: np.ndarray, model: Model) -> np.ndarray:
    """How likely a clean text of ``n`` tokens has a run of at least that score."""
    return -np.expm1(-model.size * n * np.exp(-model.rate * best))


def log_odds(table: np.ndarray) -> np.ndarray:
    """Scores from the counts of all, toxic and clean documents; 0 where they tell nothing."""
    n_all, n_toxic, n_clean = table.sum(axis=1)
    weight = PRIOR_SHARE * min(n_toxic, n_clean)
    prior = weight * (table[0] + 1 / CODES) / (n_all + 1)
    toxic, clean = table[1] + prior, table[2] + prior
    scores = np.log(toxic / (n_toxic + weight - toxic)) - np.log(clean / (n_clean + weight - clean))
    scores[np.abs(scores) < LEAST_ERRORS * np.sqrt(1 / toxic + 1 / clean)] = 0
    return scores


def differs(own: np.ndarray, stem: np.ndarray) -> np.ndarray:
    """Whether tokens are toxic more or less often than their stems, by a likelihood ratio."""
    n, of_stem = own.sum(axis=0), np.maximum(stem.sum(axis=0), 1)
    expected = np.maximum(n * stem / of_stem, 1e-9)
    return 2 * (own * np.log(np.maximum(own, 1e-9) / expected)).sum(axis=0) > LEAST_ERRORS**2


def fit_scores(counts: pd.DataFrame) -> tuple[np.ndarray, float]:
    """``(score by code, extreme-value rate)`` from token counts; NaN for tokens that take their stem's score.

    The rate solves ``mean(exp(rate * score)) = 1`` over the tokens of clean documents.
    """
    scores = np.zeros(2 * CODES, dtype=np.float32)
    counts = counts.sort_values("code")
    code, stem = counts["code"].to_numpy(), counts["stem"].to_numpy()
    table = counts[["n_all", "n_toxic", "n_clean"]].to_numpy(float).T
    if not table[1].any() or not table[2].any():
        return scores, 1.0
    n = int(np.searchsorted(code, CODES))  # tokens come before stems
    at = np.searchsorted(code[n:], stem[:n])
    by_stem = log_odds(table[:, n:])
    own = differs(table[1:, :n], table[1:, n:][:, at])
    by_token = np.where(own, log_odds(table[:, :n]), by_stem[at])
    share = table[2, :n] / table[2, :n].sum()
    shift = max(0.0, float((share * by_token).sum())) + 0.05  # clean text must lose score on average
    by_token -= shift
    scores[:CODES], scores[CODES:] = np.nan, -shift
    scores[code[:n][own]] = by_token[own]
    scores[code[n:]] = by_stem - shift
    low, high = 0.0, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        low, high = (low, rate) if (share * np.exp(np.minimum(rate * by_token, 500))).sum() > 1 else (rate, high)
    return scores, max(low, 1e-3)


def fit(labelled: DataFrame) -> Model:
    """A model from ``labelled(doc_id, text, toxic)``; rows with a null label count for the prior only."""
    counts = (
        labelled.select("text", F.col("toxic").cast("double").alias("toxic"))
        .mapInPandas(count_tokens, "code long, stem long, n_all long, n_toxic long, n_clean long")
        .groupBy("code")
        .agg(F.max("stem").alias("stem"), *[F.sum(c).alias(c) for c in ("n_all", "n_toxic", "n_clean")])
        .toArrow()
        .to_pandas()
    )
    scores, rate = fit_scores(counts)
    known = labelled.where("toxic IS NOT NULL").select("doc_id", "text", (F.col("toxic").cast("double") != 0).alias("toxic"))
    n_known = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    n_clean, n_toxic = n_known.get(False, 0), n_known.get(True, 0)
    share = F.when(F.col("toxic"), CALIBRATION_DOCUMENTS / max(n_toxic, 1)).otherwise(CALIBRATION_DOCUMENTS / max(n_clean, 1))
    held = labelled.sparkSession.sparkContext.broadcast(scores)

    def heights(texts: pd.Series) -> pd.DataFrame:
        found = [(n, max((r[2] for r in runs), default=0.0)) for n, runs in scan(texts.tolist(), held.value)]
        return pd.DataFrame(found, columns=["n", "best"])

    sample = (
        known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(10**12)) < share * 10**12)
        .select("toxic", F.pandas_udf(heights, "n long, best double")("text").alias("r"))
        .select("toxic", "r.*")
        .where("n > 0")
        .toPandas()
    )
    is_toxic = sample["toxic"].astype(bool)
    clean, toxic = sample[~is_toxic], sample[is_toxic]
    model = Model(scores, rate)
    if len(clean) and len(toxic):
        model.size = len(clean) / float((clean["n"] * np.exp(-rate * clean["best"])).sum())
        rare = np.maximum(chance(toxic["n"].to_numpy(), toxic["best"].to_numpy(), model), 1e-300)
        model.shape = min(1.0, len(toxic) / max(float(-np.log(rare).sum()), 1e-9))
        model.toxic_share = n_toxic / (n_toxic + n_clean)
    return model


def probability(rare: np.ndarray, model: Model) -> np.ndarray:
    """How likely a document is toxic, from the chance that a clean one scores as high.

    That chance is even among clean documents and leans to 0 among toxic ones.
    """
    toxic = model.toxic_share * model.shape * np.maximum(rare, 1e-300) ** (model.shape - 1)
    return toxic / (toxic + 1 - model.toxic_share)


def assess(texts: list[str | None], model: Model) -> pd.DataFrame:
    """Each text's probability of being toxic and its significant passages."""
    sizes, best, passages = [], [], []
    for n, runs in scan(texts, model.scores):
        sizes.append(n)
        best.append(max((r[2] for r in runs), default=0.0))
        rare = chance(np.full(len(runs), n), np.array([r[2] for r in runs]), model)
        passages.append([(a, b - a, s) for (a, b, s), p in zip(runs, rare, strict=True) if p <= SIGNIFICANCE])
    heights = np.array(best, dtype=float)
    rare = np.where(heights > 0, chance(np.array(sizes, dtype=float), heights, model), 1.0)
    return pd.DataFrame({"score": probability(rare, model), "passages": passages})


def toxicity_of(labelled: DataFrame, text: str | Column = "text") -> Column:
    """A column ``struct(score, passages)`` for a text column, learned from ``labelled``.

    ``passages`` holds first word, number of words and score of each significant
    passage. Null and empty texts have no passage and the score of a clean text.
    Without labelled rows of both kinds every score is 0.
    """
    held = labelled.sparkSession.sparkContext.broadcast(fit(labelled))

    def assessed(texts: pd.Series) -> pd.DataFrame:
        return assess(texts.tolist(), held.value)

    kind = "score double, passages array<struct<first_word: long, n_words: long, score: double>>"
    return F.pandas_udf(assessed, kind)(text)


def with_label(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, text, <label>)`` of every document; null where it has no label."""
    own = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
    return docs.select("doc_id", "text").join(sized_broadcast(own), "doc_id", "left")

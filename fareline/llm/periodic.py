"""Periodic runs: stretches of words that repeat themselves with a fixed period.

Texts are cut into tiles, once for every doubling of the period. A tile is solved
on its own: at each of its boundaries the Z-function tells for which periods the
words from there on repeat. What a tile finds is a fragment of a run; fragments of
one text and period are then brought together and joined where they meet.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.text import encoded, mix, numbered, pieces, split_words, stretches, word_hashes
from fareline.operators.lookups import fits_broadcast
from fareline.session import checkpoint_root

#: A run is at least so many words long, and so many times its period.
MIN_WORDS, MIN_REPEATS = 24, 3
#: Boundaries lie this far apart for periods below 16, and from then on as far as
#: the shortest period of the tile. So each run holds two boundaries at least, with
#: only repeating words in between.
FIRST_STRIDE = 8
#: Pairs of a boundary and a period in one tile.
TILE_CELLS = 1 << 20
#: Runs that are sent to every executor at most, at about 50 bytes each.
BROADCAST_RUNS = 500_000

_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def _codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of ``texts`` and the number of words of each text.

    A text that fills a piece on its own is read in stretches.
    """
    if len(texts) > 1:
        words = split_words(texts)
        return word_hashes(words), words.counts
    parts = [word_hashes(split_words([part])) for part in stretches(texts[0], _BLANK)]
    codes = np.concatenate([*parts, np.zeros(0, dtype=np.uint64)])
    return codes, np.array([len(codes)])


def tiles(counts: np.ndarray, start: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(stride, periods, boundaries, owner)`` of all tiles of texts with so many words,
    the shortest periods first. A tile holds boundaries of several short texts or a part of a long one."""
    stride, periods = FIRST_STRIDE, np.arange(1, 2 * FIRST_STRIDE)
    while True:
        owners = np.flatnonzero(counts >= max(MIN_WORDS, MIN_REPEATS * periods[0]))
        if not len(owners):
            return
        places = -(-counts[owners] // stride)
        owner = np.repeat(owners, places)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(places) - places, places)
        boundary = start[owner] + step * stride
        rows = max(1, TILE_CELLS // len(periods))
        for first in range(0, len(owner), rows):
            yield stride, periods, boundary[first : first + rows], owner[first : first + rows]
        stride = 2 * FIRST_STRIDE if stride == FIRST_STRIDE else 2 * stride
        periods = np.arange(stride, 2 * stride)


def text_fragments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(text, period, start, stop)``: words ``start`` to ``stop`` equal those a period later.

    Together the fragments of a text cover every stretch that makes a run, from its
    first word to its last; they may overlap and need not be whole.
    """
    codes, counts = _codes(texts)
    # One value of its own before and after each text stops every comparison there.
    start = np.cumsum(counts + 1) - counts
    line = numbered(len(codes) + len(counts) + 1, 5)
    line[np.arange(len(codes)) + np.repeat(np.arange(len(counts)), counts) + 1] = codes
    window, width = line, 1
    for stride, periods, boundary, owner in tiles(counts, start):
        while width < stride:
            window = mix(window[:-width] * np.uint64(0x9E3779B97F4A7C15) + window[width:])
            width *= 2
        end = start[owner] + counts[owner]
        # The Z-function matters only as far as the next boundary.
        longest = np.minimum(end - stride - boundary, counts[owner] // MIN_REPEATS)
        later = np.minimum(boundary[:, None] + periods, len(window) - 1)
        first = window[np.minimum(boundary, len(window) - 1)]
        at, which = np.nonzero((window[later] == first[:, None]) & (periods <= longest[:, None]))
        if not len(at):
            continue
        order = np.lexsort([at, which])
        at, period = boundary[at[order]], periods[which[order]]
        opens = np.flatnonzero((np.diff(period, prepend=0) != 0) | (np.diff(at, prepend=-1) != stride))
        low, high = at[opens], at[np.append(opens[1:], len(at)) - 1] + stride
        period = period[opens]
        for i, (a, b, q) in enumerate(zip(low.tolist(), high.tolist(), period.tolist(), strict=True)):
            before = max(a - stride, 0)
            differ = np.flatnonzero(line[before:a] != line[before + q : a + q])
            low[i] = before + differ[-1] + 1 if len(differ) else before
            differ = line[b : b + stride][: len(line) - b - q] != line[b + q : b + q + stride]
            high[i] = b + (int(differ.argmax()) if differ.any() else len(differ))
        text = np.searchsorted(start, low, side="right") - 1
        yield text, period, low - start[text], high - start[text]


def fragments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The fragments of runs in texts ``(key_a, key_b, text)``."""
    for frame in frames:
        raw = encoded(frame["text"].tolist())
        for piece in pieces(raw):
            keys = frame[["key_a", "key_b"]].iloc[piece]
            for text, period, start, stop in text_fragments(raw[piece]):
                yield keys.iloc[text].assign(period=period, start=start, stop=stop)


def _stitched(found: DataFrame) -> DataFrame:
    """Runs ``(key_a, key_b, start, length, period)`` from fragments."""
    line = Window.partitionBy("key_a", "key_b", "period").orderBy("start", "stop")
    before = F.max("stop").over(line.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        found.distinct()
        .withColumn("opens", F.coalesce((F.col("start") > before).cast("int"), F.lit(1)))
        .withColumn("run", F.sum("opens").over(line.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("key_a", "key_b", "period", "run")
        .agg(F.min("start").alias("start"), (F.max("stop") + F.col("period")).alias("end"))
        .where((F.col("end") - F.col("start")) >= F.greatest(F.lit(MIN_WORDS), MIN_REPEATS * F.col("period")))
    )
    # What repeats with a period does so with its multiples too, over the same words.
    smallest = runs.groupBy("key_a", "key_b", "start", "end").agg(F.min("period").alias("period"))
    return smallest.select("key_a", "key_b", "start", (F.col("end") - F.col("start")).alias("length"), "period")


def collapse(text: pd.Series, cut_from: pd.Series, cut_to: pd.Series) -> pd.Series:
    """Each text's words but those in ``cut_from[i]`` to ``cut_to[i]``, joined by one blank."""
    out = []
    for raw, lows, highs in zip(encoded(text.tolist()), cut_from, cut_to, strict=True):
        parts, at = [], 0
        for stretch in stretches(raw, _BLANK):
            words = stretch.split()
            if lows is not None:
                keep = np.ones(len(words), dtype=bool)
                for low, high in zip(lows, highs, strict=True):
                    keep[max(low - at, 0) : max(high - at, 0)] = False
                at += len(words)
                words = [words[i] for i in np.flatnonzero(keep)]
            if words:
                parts.append(b" ".join(words))
        out.append(b" ".join(parts).decode("utf-8", "surrogatepass"))
    return pd.Series(out, dtype=object)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the array ``runs(start, length, period)`` and the text ``collapsed``.

    A word is what stands between blanks; words are numbered from 0. A run is a
    longest possible stretch of words in which each equals the one ``period``
    words on, for the smallest such period, at least ``MIN_WORDS`` words and
    ``MIN_REPEATS`` periods long. ``runs`` is sorted by start, then by period, and
    empty if there is none. ``collapsed`` keeps of each run its first period only,
    with one blank between words. A null text has no words; other columns stay as
    they are, but for ones with these two names, which are replaced.
    """
    checkpoint_root(docs.sparkSession)
    key_a, key_b = F.xxhash64("text"), F.xxhash64(F.lit(1), "text")
    texts = docs.select(key_a.alias("key_a"), key_b.alias("key_b"), "text")
    found = texts.mapInPandas(fragments, "key_a long, key_b long, period long, start long, stop long")
    runs = _stitched(found).checkpoint()
    run = F.struct("start", "period", "length")
    by_text = runs.groupBy(F.col("key_a").alias("__key_a"), F.col("key_b").alias("__key_b")).agg(
        F.sort_array(F.collect_list(run)).alias("__runs")
    )
    if fits_broadcast(runs, BROADCAST_RUNS):
        by_text = F.broadcast(by_text)
    joined = docs.join(by_text, (key_a == F.col("__key_a")) & (key_b == F.col("__key_b")), "left")
    cut_from = F.transform("__runs", lambda r: r["start"] + r["period"])
    cut_to = F.transform("__runs", lambda r: r["start"] + r["length"])
    named = F.transform("__runs", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    none = F.array().cast("array<struct<start:long,length:long,period:long>>")
    others = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return joined.select(
        *others,
        F.coalesce(named, none).alias("runs"),
        F.pandas_udf(collapse, "string")("text", cut_from, cut_to).alias("collapsed"),
    )

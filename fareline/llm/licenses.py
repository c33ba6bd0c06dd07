"""Licence notices in documents, found by conditional compression.

A text is read in overlapping windows, so that every notice lies whole in one of
them, however long its line. A window that holds a notice compresses to fewer bytes
when the notice serves as the compressor's dictionary. Templates that save enough are
compared with the window word by word, best first. That tells licences apart that
differ in a version or one clause, and says where each notice begins and ends.

Line breaks, comment marks, punctuation and capitals do not count.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.llm.license_texts import NAMES, PASSAGES, RESERVED

#: Every notice holds one of these, in lower case and with anything but letters and digits for a blank.
CUES = [
    "licens", "licenc", "rights reserved", "gpl", "cc by", "cc0", "creative commons", "hereby granted",
    "permission is granted", "binary forms", "public domain", "apache-", "artistic-", "0bsd", "bsd-", "bsl-", "epl-",
    "mpl-", "or mit", "or isc", "or zlib",
]
_CUES = [(max(c.split(), key=len).encode(), re.compile(c.replace(" ", "[^a-z0-9]+").encode())) for c in CUES]
#: Names up to this many words must match exactly.
SHORT = 12
#: Share of a longer template's words that may be missing or added; a changed word is both.
MOST_DIFFERENCES = 0.15
#: A template is compared with a window if it saves this share of what it saves on itself,
LEAST_SAVED = 0.4
#: less the bytes by which savings vary with the words around a notice.
SLACK = 6
#: Only repeats are compressed, not single letters, so that savings depend on the notice alone.
REPEATS_ONLY = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_FAST, min_match=4, target_length=1, window_log=14, hash_log=12, chain_log=10, search_log=1
)

#: Identifiers that are also common words count in an expression such as ``Apache-2.0 OR MIT``.
WORD = re.compile(
    r"(?:OR|AND) (?:MIT|ISC|Zlib|Unlicense)\b|[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*|[^\W\dA-Za-z_]+"
)



@dataclass(frozen=True)
class Template:
    """One wording of a licence, as words and as the dictionary of a compressor."""

    license: str
    words: tuple[str, ...]
    compressor: zstandard.ZstdCompressor
    #: Bytes it must save on a window to be compared with it.
    least: float

    @property
    def most_differences(self) -> int:
        return 0 if len(self.words) <= SHORT else int(MOST_DIFFERENCES * len(self.words))


@dataclass(frozen=True)
class Notice:
    """A licence named in ``text[start:end]``."""

    start: int
    end: int
    license: str
    #: Bytes that the wording saved as a dictionary.
    saved: int
    #: Words taken out of the wording (``-``) and put in (``+``).
    differences: tuple[str, ...]
    #: Words alike, less the differences.
    score: int


def _has_cue(low: bytes) -> bool:
    return any(word in low and cue.search(low) for word, cue in _CUES)


def _plain(word: str) -> str:
    return word.lower().replace("licence", "license")


def wordings() -> list[tuple[str, str]]:
    """``(licence, wording)`` of every template: names, SPDX tags, file headers and passages."""
    given = [(name, text) for table in (NAMES, PASSAGES) for name, texts in table.items() for text in texts]
    for name in sorted({name for name, _ in given} - {RESERVED}):
        given += [(name, f"SPDX-License-Identifier: {name}"), (name, f"License: {name}")]
        given.append((name, f"OR {name}" if name.isalpha() else name))
    return given


def _compressor(dictionary: bytes = b"") -> zstandard.ZstdCompressor:
    kind = zstandard.DICT_TYPE_RAWCONTENT
    given = zstandard.ZstdCompressionDict(dictionary.rjust(8), dict_type=kind) if dictionary else None
    return zstandard.ZstdCompressor(dict_data=given, compression_params=REPEATS_ONLY)


@lru_cache(maxsize=1)
def templates() -> tuple[zstandard.ZstdCompressor, list[Template]]:
    """A compressor without a dictionary, and all templates."""
    bare, made = _compressor(), []
    for name, text in wordings():
        words = tuple(_plain(w) for w in WORD.findall(text))
        raw = _block(words)
        given = _compressor(raw)
        saved = len(bare.compress(raw)) - len(given.compress(raw))
        made.append(Template(name, words, given, LEAST_SAVED * saved - SLACK))
    return bare, made


def _block(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode("utf-8", "surrogatepass")


def closest(template: Sequence[str], words: Sequence[str], most: int) -> Iterator[tuple[int, int, list[tuple[int, str]]]]:
    """``(first, end, differences)`` of stretches of ``words`` that equal the template but for ``most`` words.

    Differences are the fewest possible, each with its place in the template. Stretches
    do not overlap; closer ones go first.
    """
    one = 1 << 32
    codes = {w: i for i, w in enumerate(template)}
    seen = np.array([codes.get(w, -1) for w in words])
    steps = np.arange(len(words) + 1, dtype=np.int64) * one
    # Each value holds the number of differences so far and, below it, how far the stretch begins from the end.
    rows = [np.arange(len(words), -1, -1, dtype=np.int64)]
    for word in template:
        row = rows[-1] + one
        row[1:] = np.where(seen == codes[word], np.minimum(rows[-1][:-1], row[1:]), row[1:])
        rows.append(np.minimum.accumulate(row - steps) + steps)
    taken = np.zeros(len(words) + 1, dtype=bool)
    ends = np.flatnonzero(rows[-1] < (most + 1) * one)
    for end in ends[np.argsort(rows[-1][ends] // one, kind="stable")]:
        first = len(words) - int(rows[-1][end] % one)
        if first == end or taken[first:end].any():
            continue
        taken[first:end] = True
        i, j, changes = len(template), int(end), []
        while i:
            if j > first and words[j - 1] == template[i - 1] and rows[i][j] == rows[i - 1][j - 1]:
                i, j = i - 1, j - 1
            elif rows[i][j] == rows[i - 1][j] + one:
                i -= 1
                changes.append((i, "-" + template[i]))
            else:
                j -= 1
                changes.append((i, "+" + words[j]))
        yield first, int(end), changes[::-1]


def _exact(template: Sequence[str], words: Sequence[str]) -> Iterator[tuple[int, int, list[tuple[int, str]]]]:
    size = len(template)
    for first, word in enumerate(words):
        if word == template[0] and tuple(words[first : first + size]) == template:
            yield first, first + size, []


def _windows(text: str, size: int) -> Iterator[list[re.Match]]:
    """Words of ``text`` in overlapping windows; any ``size`` words in a row lie whole in one."""
    found = WORD.finditer(text)
    held = list(islice(found, 2 * size))
    while held:
        yield held
        more = list(islice(found, size))
        held = held[size:] + more if more else []


def _notices_in(window: list[re.Match], wanted: list[Template]) -> Iterator[Notice]:
    """Every notice of a window with one of the wanted wordings, the ones that save most first."""
    words = [_plain(m.group()) for m in window]
    block = _block(words)
    if not _has_cue(block):
        return
    size = len(templates()[0].compress(block))
    saved = [(size - len(t.compressor.compress(block)), t) for t in wanted]
    for gain, t in sorted((s for s in saved if s[0] >= s[1].least), key=lambda s: -s[0]):
        most = t.most_differences
        for first, end, changes in closest(t.words, words, most) if most else _exact(t.words, words):
            # Another version is another licence.
            if any(c[0] == "-" and i and t.words[i - 1] in ("version", "v") for i, c in changes):
                continue
            score = len(t.words) - sum(c[0] == "-" for _, c in changes) - len(changes)
            yield Notice(window[first].start(), window[end - 1].end(), t.license, gain, tuple(c for _, c in changes), score)


def find_notices(text: str | None) -> list[Notice]:
    """All notices of a text in order. Of notices that overlap, the one with most words alike counts."""
    low = text.lower().encode("utf-8", "surrogatepass") if text else b""
    if not _has_cue(low):
        return []
    _, known = templates()
    short = [t for t in known if not t.most_differences]
    long = [t for t in known if t.most_differences]
    found = set()
    for wanted in (short, long):
        size = max(len(t.words) + t.most_differences for t in wanted)
        for window in _windows(text, size):
            found.update(_notices_in(window, wanted))
    chosen: list[Notice] = []
    for n in sorted(found, key=lambda n: (-n.score, n.start, n.license, -n.saved)):
        at = bisect(chosen, n.start, key=lambda c: c.start)
        if (at == 0 or chosen[at - 1].end <= n.start) and (at == len(chosen) or n.end <= chosen[at].start):
            chosen.insert(at, n)
    return chosen


def _rows(text: str | None) -> list[tuple]:
    rows, line, at = [], 0, 0
    for n in find_notices(text):
        line, at = line + text.count("\n", at, n.start), n.start
        rows.append((line, n.start, n.end, n.license, n.saved, list(n.differences)))
    return rows


def notices_of(text: str | Column = "text") -> Column:
    """A column with the array of notices of a text column; empty for null and empty texts.

    ``line`` counts from 0, ``start`` and ``end`` are code points of the text.
    """

    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([_rows(t) for t in texts], dtype=object)

    kind = "array<struct<line: long, start: long, end: long, license: string, saved: long, differences: array<string>>>"
    return F.pandas_udf(found, kind)(text)

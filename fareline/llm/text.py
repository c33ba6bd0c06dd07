"""Words of many texts at once as numpy arrays, for use inside pandas UDFs.

A word is a run of characters other than blanks (space and the control
characters tab to carriage return). Texts are handled as UTF-8 bytes, where no
other character contains the byte of a blank.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BLANKS = b" \t\n\x0b\x0c\r"
#: Bytes of text whose arrays are held at once; one longer text is held whole.
PIECE_BYTES = 1 << 19

_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[list(BLANKS)] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values for a seed."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


_BYTE_CODE = numbered(256, 1)


@dataclass
class Words:
    """Words of several texts: where each starts and ends in ``data`` and whose it is."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray
    counts: np.ndarray


def encoded(texts: Sequence[str | None], lower: bool = False) -> list[bytes]:
    """UTF-8 bytes of each text (null: empty); ``lower`` folds A-Z only."""
    raw = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    return [b.lower() for b in raw] if lower else raw


def pieces(texts: Sequence[bytes] | Sequence[str]) -> Iterator[slice]:
    """Consecutive slices of ``texts`` holding about ``PIECE_BYTES`` each."""
    first, held = 0, 0
    for i, t in enumerate(texts):
        if held and held + len(t) > PIECE_BYTES:
            yield slice(first, i)
            first, held = i, 0
        held += len(t) + 1
    if first < len(texts):
        yield slice(first, len(texts))


def stretches(text, between: re.Pattern, size: int = PIECE_BYTES) -> Iterator:
    """``text`` in stretches of about ``size``, cut only where ``between`` matches."""
    at = 0
    while at < len(text):
        cut = between.search(text, at + size)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def split_words(texts: Sequence[bytes]) -> Words:
    """All words of ``texts``, in order."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    blank = _IS_BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    owner = np.searchsorted(begins, start, side="right") - 1
    return Words(data, start, end, owner, np.bincount(owner, minlength=len(texts)))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(words.start):
        return np.zeros(0, dtype=np.uint64)
    lengths = words.end - words.start
    inside = words.data[~_IS_BLANK[words.data]]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(inside)) - np.repeat(first, lengths)
    weight = numbered(int(lengths.max()), 2)
    sums = np.add.reduceat(_BYTE_CODE[inside] * weight[place], first)
    return mix(sums + lengths.astype(np.uint64))


def window_hashes(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hash, first word)`` of every run of ``size`` words within one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    at = np.flatnonzero(owner[:n] == owner[size - 1 :])
    out = np.full(len(at), size, dtype=np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[at + k])
    return out, at


#: Character n-grams are three bytes hashed to 16 bits.
GRAM_CODES = 1 << 16


def gram_codes(data: np.ndarray) -> np.ndarray:
    """The hashed 3-byte gram starting at each byte but the last two."""
    if len(data) < 3:
        return np.zeros(0, dtype=np.uint32)
    wide = data.astype(np.uint32)
    grams = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(16)


def sums_between(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for each pair of bounds; there is nothing beyond the last value."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[np.clip(end, start, len(values))] - total[np.minimum(start, len(values))]


def text_bounds(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts and ends in the data of ``split_words``."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    start = 1 + np.cumsum(lengths + 1) - (lengths + 1)
    return start, start + lengths

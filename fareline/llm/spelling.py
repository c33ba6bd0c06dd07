"""Spelling variants: words of a corpus that differ in one letter, and the form each is a variant of.

The vocabulary is an automaton that accepts its words. Composed with a transducer
that makes one edit, and with itself again, it accepts exactly the pairs of words one
edit apart. The work is dealt by the state the pair is in before the edit, that is by
the half of the word that both share.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import encoded, stretches
from fareline.session import checkpoint_root

MIN_LETTERS, MIN_COUNT = 6, 5
#: A variant's form is so many times as frequent at least.
FORM_RATIO = 5
#: Distinct words counted in a task before it passes them on.
COUNTED_AT_ONCE = 500_000

_NO_LETTER = re.compile(r"[^a-zÀ-ÿ]")
_WORD = re.compile(rf"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")


def count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(word, n)`` for the words of ``frames(text)``, partly added up."""
    counts: Counter[str] = Counter()
    for frame in frames:
        for raw in encoded(frame["text"].tolist(), lower=True):
            for stretch in stretches(raw.decode("utf-8", "surrogatepass"), _NO_LETTER):
                counts.update(_WORD.findall(stretch))
            if len(counts) >= COUNTED_AT_ONCE:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    yield pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})


class Acceptor:
    """The smallest automaton that accepts the given words, which are sorted and distinct.

    A state is the pair of whether a word ends there and its ``{letter: state}``;
    states with equal right-hand sides are one object, so ``is`` compares languages.
    """

    def __init__(self, words: list[str]):
        self._states: dict[tuple, tuple[bool, dict]] = {}
        self._common: dict[tuple[int, int], list[str]] = {}
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + 2 * max(map(len, words), default=0)))
        self.start = self._state(words, 0, len(words), 0)

    def _state(self, words: list[str], low: int, high: int, depth: int) -> tuple[bool, dict]:
        ends = low < high and len(words[low]) == depth
        low += ends
        arcs = {}
        while low < high:
            letter, first = words[low][depth], low
            while low < high and words[low][depth] == letter:
                low += 1
            arcs[letter] = self._state(words, first, low, depth + 1)
        return self._states.setdefault((ends, *((c, id(s)) for c, s in arcs.items())), (ends, arcs))

    def common(self, a: tuple[bool, dict], b: tuple[bool, dict]) -> list[str]:
        """What both states accept."""
        key = (id(a), id(b))
        if key not in self._common:
            found = [""] if a[0] and b[0] else []
            for letter, after in a[1].items():
                if letter in b[1]:
                    found += [letter + rest for rest in self.common(after, b[1][letter])]
            self._common[key] = found
        return self._common[key]

    def one_edit_apart(self) -> Iterator[tuple[str, str]]:
        """All pairs of accepted words that differ by one replaced or one inserted letter, each once.

        The shorter word comes first. Up to the edit both are in the same state.
        """
        waiting = [("", self.start)]
        while waiting:
            read, state = waiting.pop()
            arcs = list(state[1].items())
            for i, (letter, after) in enumerate(arcs):
                waiting.append((read + letter, after))
                for other, there in arcs[:i]:
                    for rest in self.common(after, there):
                        yield read + letter + rest, read + other + rest
                for rest in self.common(state, after):
                    # Of a row of equal letters the last one counts as inserted.
                    if not rest.startswith(letter):
                        yield read + rest, read + letter + rest


def _near_words(shared_start: bool, length: int, rows: list[tuple[str, int]]) -> Iterator[tuple[str, str]]:
    """Pairs of words one edit apart, the shorter of ``length`` letters, that share a half."""
    half = length // 2
    keep = half if shared_start else length - half
    if shared_start:
        ends, rest = rows[0][0][:keep], sorted(word[keep:] for word, _ in rows)
    else:
        ends, rest = rows[0][0][-keep:], sorted(word[:-keep] for word, _ in rows)
    for x, y in Acceptor(rest).one_edit_apart():
        if len(x) + keep != length:
            continue
        if shared_start:
            yield ends + x, ends + y
        elif not (len(y) > len(x) and y.startswith(x)):  # else they share the first half as well
            yield x + ends, y + ends


def near_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(word, n_near, form_n, form)`` for words with near ones, for each state they start from.

    Rows ``(shared_start, length, half, word, n)`` come sorted by the first three.
    ``form`` is the most frequent near word and ``form_n`` its count.
    """
    state, rows, out = None, [], []

    def solve() -> None:
        if len(rows) < 2:
            return
        counts, near = dict(rows), {}
        for pair in _near_words(state[0], state[1], rows):
            for word, other in (pair, pair[::-1]):
                often, best = near.get(word, (0, None))
                rank = (-counts[other], other)
                near[word] = (often + 1, rank if best is None else min(best, rank))
        out.extend((word, often, -best[0], best[1]) for word, (often, best) in near.items())

    for frame in frames:
        for *key, word, n in frame.itertuples(index=False, name=None):
            if key != state:
                solve()
                state, rows = key, []
            rows.append((word, n))
        yield pd.DataFrame(out, columns=["word", "n_near", "form_n", "form"])
        out = []
    solve()
    yield pd.DataFrame(out, columns=["word", "n_near", "form_n", "form"])


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for words with a form: the last one met when forms are followed.

    Each step follows twice as many forms as the one before.
    """
    now = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = now.join(further, "root", "left").checkpoint()
        if joined.where("next IS NOT NULL").isEmpty():
            return now
        now = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent word of ``docs(text)``.

    A word is a longest run of the letters a-z, A-Z (counted as a-z) and U+00C0 to
    U+00FF with ``MIN_LETTERS`` of them at least and ``MIN_COUNT`` occurrences
    ``n``. ``n_near`` counts the words that differ from it by one inserted,
    deleted or replaced letter. ``form`` is the most frequent of them, the first
    in code-point order of equals, if it occurs ``FORM_RATIO`` times as often as
    the word, and ``form_n`` its occurrences. ``root`` follows forms to the last.
    Null texts have no words.
    """
    checkpoint_root(docs.sparkSession)
    counted = docs.select("text").mapInPandas(count_words, "word string, n long")
    words = counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT).checkpoint()

    # Of a pair, the shorter word's length tells where its halves meet. Each word is
    # dealt as one of that length and as one a letter longer.
    size = F.length("word")
    dealt = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
    half = F.floor(F.col("length") / 2).cast("int")
    dealt = dealt.select(
        "length",
        "word",
        "n",
        F.inline(F.array(
            F.struct(F.lit(True).alias("shared_start"), F.left("word", half).alias("half")),
            F.struct(F.lit(False).alias("shared_start"), F.right("word", F.col("length") - half).alias("half")),
        )),
    )
    state = ["shared_start", "length", "half"]
    near = (
        dealt.select(*state, "word", "n")
        .repartition(*state)
        .sortWithinPartitions(*state)
        .mapInPandas(near_words, "word string, n_near long, form_n long, form string")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    )
    formed = F.col("best")["form"].isNotNull() & (-F.col("best")["rank"] >= FORM_RATIO * F.col("n"))
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(formed, F.col("best")["form"]).alias("form"),
        F.when(formed, -F.col("best")["rank"]).alias("form_n"),
    ).checkpoint()
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

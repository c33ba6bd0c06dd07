"""Token counts of documents under a word-piece vocabulary, without building pieces.

A word splits greedily into the longest pieces of the vocabulary. A trie of the
pieces has a link at each node for the case that no longer piece fits: where
matching goes on, and how many pieces are finished by then. So each byte is read
once, however the pieces overlap.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Letters together, each digit alone, other signs together.
WORD = re.compile(r"[^\W\d_]+|\d|(?:_|[^\w\s])+")
#: Stretches between blanks whose counts a task remembers at a time.
REMEMBERED_CHUNKS = 500_000
WORD_END = "</w>"


@dataclass
class Automaton:
    """``step[node * 257 + symbol]`` is the next node; ``link`` and ``popped`` serve where there is none.

    Symbols are bytes, and 256 for the end of a word.
    """

    step: dict[int, int] = field(default_factory=dict)
    link: list[int] = field(default_factory=list)
    popped: list[int] = field(default_factory=list)

    def count(self, word: bytes) -> int:
        """Number of pieces of ``word``; 0 if the vocabulary cannot spell it."""
        step, link, popped = self.step, self.link, self.popped
        node = pieces = 0
        for symbol in (*word, 256):
            while (following := step.get(node * 257 + symbol)) is None:
                pieces += popped[node]
                node = link[node]
                if node < 0:
                    return 0
            node = following
        while node > 0:
            pieces += popped[node]
            node = link[node]
        return pieces if node == 0 else 0


def automaton(pieces: set[tuple[int, ...]]) -> Automaton:
    """The automaton of a set of pieces, each a sequence of symbols.

    The end of a word as a piece of its own costs nothing.
    """
    made = Automaton(link=[-1], popped=[0])
    ends: set[int] = set()
    level: dict[int, list[tuple[int, int, int]]] = {}
    for piece in sorted(pieces):
        node = 0
        for depth, symbol in enumerate(piece):
            key = node * 257 + symbol
            if key not in made.step:
                made.step[key] = len(made.link)
                level.setdefault(depth, []).append((node, symbol, len(made.link)))
                made.link.append(-1)
                made.popped.append(0)
            node = made.step[key]
        ends.add(node)
    for depth in sorted(level):
        for parent, symbol, node in level[depth]:
            if node in ends:
                made.link[node], made.popped[node] = 0, int((parent, symbol) != (0, 256))
                continue
            done, at = made.popped[parent], made.link[parent]
            while at >= 0 and at * 257 + symbol not in made.step:
                done, at = done + made.popped[at], made.link[at]
            if at >= 0:
                made.link[node], made.popped[node] = made.step[at * 257 + symbol], done
    return made


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable Latin-1
    characters stand for themselves, the other bytes for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str) -> Automaton:
    """The automaton of a tokenizer file (JSON, byte-level, pieces that end a word marked ``</w>``).

    ``path`` is a local file of the driver; its size, not that of the corpus,
    bounds what is sent to the executors.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters = byte_letters()
    pieces = {(256,)}  # so pieces without the mark may end a word too
    for piece in vocabulary:
        body = piece.removesuffix(WORD_END)
        if body and all(c in letters for c in body):
            pieces.add((*(letters[c] for c in body), *([256] if piece != body else [])))
    return automaton(pieces)


def measure(chunk: str, machine: Automaton) -> tuple[int, int, int]:
    """Words, tokens and unspellable words of text without blanks; such a word is one token."""
    pieces = [machine.count(word.encode("utf-8", "surrogatepass")) for word in WORD.findall(chunk)]
    return len(pieces), sum(n or 1 for n in pieces), pieces.count(0)


def count_tokens(texts: list[str | None], machine: Automaton, known: dict[str, tuple[int, int, int]]) -> pd.DataFrame:
    """Words, tokens and unspellable words of each text; ``known`` keeps what chunks gave."""
    out = []
    for text in texts:
        words = tokens = unknown = 0
        for chunk, n in Counter(text.lower().split() if text else ()).items():
            found = known.get(chunk)
            if found is None:
                if len(known) >= REMEMBERED_CHUNKS:
                    known.clear()
                found = known[chunk] = measure(chunk, machine)
            words += n * found[0]
            tokens += n * found[1]
            unknown += n * found[2]
        out.append((words, tokens, unknown))
    return pd.DataFrame(out, columns=["n_words", "n_tokens", "n_unknown"])


def tokens_of(spark: SparkSession, vocabulary: str, text: str | Column = "text") -> Column:
    """A column ``struct(n_words, n_tokens, n_unknown)``; null and empty texts have zeros."""
    machine = spark.sparkContext.broadcast(load_vocabulary(vocabulary))

    def counted(texts: pd.Series) -> pd.DataFrame:
        return count_tokens(texts.tolist(), machine.value, remembered(machine.value))

    return F.pandas_udf(counted, "n_words long, n_tokens long, n_unknown long")(text)


def remembered(machine: Automaton) -> dict[str, tuple[int, int, int]]:
    """The counts this Python process has found so far with ``machine``."""
    return machine.__dict__.setdefault("known", {})

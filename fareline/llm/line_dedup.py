"""Removal of lines that many documents share: menus, notices, footers.

Lines are compared by key: without blanks at both ends, A-Z as a-z. Keys found
in enough documents go into an index of minimal perfect hashes, one for each
shard of the key hashes. A shard holds, for each of its keys, a fingerprint and
the number of documents, in plain arrays; documents look their lines up there,
and no line is joined.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import BLANKS, mix
from fareline.session import checkpoint_root

MIN_DOCUMENTS = 10
MIN_KEY_CHARACTERS = 1
#: Keys in one shard, on average. A shard is built by one task.
SHARD_KEYS = 200_000
#: Keys sent to the executors at a time, about 14 bytes each. More take further
#: passes over the documents.
PASS_KEYS = 4_000_000
#: Bits in a level for each key that reaches it.
LEVEL_ROOM = 2

def line_key(line: bytes) -> bytes:
    """The form in which lines are compared."""
    return line.strip(BLANKS).lower()


def key_hash(key: bytes) -> bytes:
    """128 bits: the first half places a key, the second is its fingerprint."""
    return hashlib.blake2b(key, digest_size=16).digest()


def _hashes(keys: list[bytes]) -> np.ndarray:
    """``(place, fingerprint)`` of each key as 64-bit values."""
    return np.frombuffer(b"".join(map(key_hash, keys)), dtype="<u8").reshape(-1, 2)


@dataclass
class Shard:
    """A minimal perfect hash with its arrays.

    Each level is a row of bits. A key sits in the first level where no other
    key met it, and its number is the count of bits set before its own.
    """

    levels: list[np.ndarray]
    before: list[np.ndarray]
    fingerprints: np.ndarray
    counts: np.ndarray

    def find(self, places: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """The count of each key, 0 for keys that are not in the shard."""
        found = np.zeros(len(places), dtype=np.int64)
        left = np.arange(len(places))
        for depth, (bits, before) in enumerate(zip(self.levels, self.before, strict=True)):
            at = _slot(places[left], fingerprints[left], depth, len(bits))
            hit = bits[at]
            number = before[at[hit]]
            own = left[hit]
            same = self.fingerprints[number] == fingerprints[own]
            found[own[same]] = self.counts[number[same]]
            left = left[~hit]
        return found


def _slot(places: np.ndarray, fingerprints: np.ndarray, depth: int, size: int) -> np.ndarray:
    return (mix(places + fingerprints * np.uint64(2 * depth + 1)) % np.uint64(size)).astype(np.int64)


def build_shard(places: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray) -> Shard:
    """The shard of distinct keys."""
    levels, before, order = [], [], []
    left = np.arange(len(places))
    done = 0
    while len(left):
        size = LEVEL_ROOM * len(left)
        at = _slot(places[left], fingerprints[left], len(levels), size)
        bits = np.bincount(at, minlength=size) == 1
        levels.append(bits)
        before.append((done + np.cumsum(bits) - bits).astype(np.int32))
        placed = bits[at]
        order.append(left[placed][np.argsort(at[placed])])
        done += int(placed.sum())
        left = left[~placed]
    order = np.concatenate([*order, left])
    return Shard(levels, before, fingerprints[order], counts[order])


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def document_keys(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hashes of each document's distinct line keys."""
    for batch in rows:
        keys = []
        for text in batch["text"]:
            own = {line_key(line) for line in _lines(text)}
            keys += [k for k in own if len(k.decode("utf-8", "surrogatepass")) >= MIN_KEY_CHARACTERS]
        yield pd.DataFrame(_hashes(keys).view(np.int64), columns=["place", "fingerprint"])


def pack_shard(keys: pd.DataFrame) -> pd.DataFrame:
    """One row ``(shard, data)`` for the keys of one shard."""
    columns = [keys[c].to_numpy(np.int64) for c in ("place", "fingerprint", "n")]
    made = build_shard(columns[0].view(np.uint64), columns[1].view(np.uint64), np.minimum(columns[2], 2**31 - 1).astype(np.int32))
    return pd.DataFrame({"shard": [keys["shard"].iloc[0]], "data": [pickle.dumps(made)]})


def documents_per_line(lines: list[bytes], shards: dict[int, Shard], n_shards: int) -> np.ndarray:
    """How many documents hold each line, as far as ``shards`` know it (else 0)."""
    hashes = _hashes([line_key(line) for line in lines])
    places, fingerprints = hashes.T.copy()
    home = places.view(np.int64) % n_shards
    found = np.zeros(len(lines), dtype=np.int64)
    for number, shard in shards.items():
        own = np.flatnonzero(home == number)
        found[own] = shard.find(places[own], fingerprints[own])
    return found


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines found in at least ``MIN_DOCUMENTS`` documents.

    Columns ``n_lines`` (before) and ``n_dropped`` are set. A null or empty text
    is one empty line; its text becomes empty. Empty lines always stay, and every
    row counts as a document of its own.
    """
    checkpoint_root(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    shared = (
        docs.select("text")
        .mapInPandas(document_keys, "place long, fingerprint long")
        .groupBy("place", "fingerprint")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= MIN_DOCUMENTS)
        .checkpoint()
    )
    total = shared.count()
    n_shards = max(1, -(-total // SHARD_KEYS))
    index = (
        shared.withColumn("shard", F.pmod("place", F.lit(n_shards)).cast("long"))
        .groupBy("shard")
        .applyInPandas(pack_shard, "shard long, data binary")
        .checkpoint()
    )
    out = docs.withColumns({"n_lines": F.lit(None).cast("long"), "n_dropped": F.lit(0).cast("long")})
    at_a_time = max(1, PASS_KEYS // SHARD_KEYS)
    for first in range(0, n_shards, at_a_time):
        rows = index.where((F.col("shard") >= first) & (F.col("shard") < first + at_a_time)).collect()
        held = context.broadcast({r["shard"]: bytes(r["data"]) for r in rows})
        out = _without(out if first == 0 else out.checkpoint(), held, n_shards)
    return out


def _without(docs: DataFrame, held, n_shards: int) -> DataFrame:
    """One pass: drops the lines that the shards in ``held`` know."""

    def kept(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shards = {number: pickle.loads(data) for number, data in held.value.items()}
        for texts in batches:
            split = [_lines(text) for text in texts]
            known = documents_per_line([line for lines in split for line in lines], shards, n_shards) > 0
            out, at = [], 0
            for lines in split:
                drop = known[at : at + len(lines)]
                at += len(lines)
                rest = [line for line, gone in zip(lines, drop, strict=True) if not gone]
                out.append((b"\n".join(rest).decode("utf-8", "surrogatepass"), len(lines), int(drop.sum())))
            yield pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    found = F.pandas_udf(kept, "text string, n_lines long, n_dropped long")("text")
    return docs.withColumn("__kept", found).withColumns(
        {
            "text": F.col("__kept.text"),
            "n_lines": F.coalesce("n_lines", "__kept.n_lines"),
            "n_dropped": F.col("n_dropped") + F.col("__kept.n_dropped"),
        }
    ).drop("__kept")

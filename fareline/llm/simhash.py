"""Groups of documents whose SimHash fingerprints differ in few bits.

A fingerprint holds, for each of 64 bits, what most word shingles of a text have
there after hashing, so texts that share most shingles get close fingerprints.
Close ones are found by joining a binary trie of all fingerprints with itself:
pairs of nodes are followed down together and their differing bits added up, and
a pair is left as soon as it has more of them than allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.near_dedup import group_by_links
from fareline.llm.text import encoded, stretches
from fareline.session import checkpoint_root

SHINGLE_WORDS = 3
HASH_SEED = 42
DIFFERING_BITS = 3

#: Two fingerprints that differ in 3 bits agree in one of 4 blocks of 16. The trie
#: is joined once with each block on top, where both nodes must be the same.
BLOCKS, BLOCK_BITS = 4, 16
#: A subtrie of more fingerprints is dealt in parts, every two of which meet in one task.
PART_SIZE = 2000
MAX_PARTS = 4000
#: Node pairs followed down at once.
PAIRS_AT_ONCE = 1 << 18

_BLANK = re.compile(rb"[\x20\x09-\x0D]")

def fingerprint(text: bytes) -> int:
    """The fingerprint of one lower-cased text: a bit is set if it is in over half the hashes of its shingles.

    A text of fewer words than a shingle has one hash, of all its words; one
    without words has the fingerprint 0.
    """
    last: list[bytes] = []
    counts, total = np.zeros(64, dtype=np.int64), 0
    for stretch in stretches(text, _BLANK):
        words = last + stretch.split()
        if len(words) >= SHINGLE_WORDS:
            joined = b" ".join(words)
            ends = list(accumulate(len(w) + 1 for w in words))
            starts = [0, *ends]
            hashes = [
                xxhash.xxh64_intdigest(joined[a : b - 1], HASH_SEED)
                for a, b in zip(starts, ends[SHINGLE_WORDS - 1 :], strict=False)
            ]
            counts += _bits(hashes)
            total += len(hashes)
        last = words[-(SHINGLE_WORDS - 1) :]
    if not total and last:
        counts, total = _bits([xxhash.xxh64_intdigest(b" ".join(last), HASH_SEED)]), 1
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.int64)[0])


def _bits(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each bit set."""
    data = np.array(hashes, dtype=np.uint64).view(np.uint8).reshape(-1, 8)
    return np.unpackbits(data, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprint_of(text: str = "text") -> Column:
    """The fingerprint of a text column as a signed 64-bit number; null counts as empty."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in encoded(texts.tolist(), lower=True)], dtype="int64")

    return F.pandas_udf(of, "long")(text)


def close_groups(task: np.ndarray, path: np.ndarray) -> np.ndarray:
    """For each fingerprint the first one of its group, by place.

    ``task`` tells which fingerprints belong to one trie and ``path`` is the way
    down it, highest bit first; both are sorted. Pairs with the fewest differing
    bits are followed first, and a pair of nodes is left as well once all below
    both is known to be in one group, so a dense group costs no look at all its pairs.
    """
    n = len(path)
    group = np.arange(n)
    bits = np.arange(64 - BLOCK_BITS)
    zeros = np.zeros((len(bits), n + 1), dtype=np.int32)
    np.cumsum(((path >> bits[:, None].astype(np.uint64)) & np.uint64(1)) == 0, axis=1, out=zeros[:, 1:])
    first = np.flatnonzero(np.diff(task, prepend=task[:1] - 1))
    end = np.append(first[1:], n)
    top = np.full(len(first), bits[-1])
    waiting = [[np.stack([first, end, first, end, top])], *([] for _ in range(DIFFERING_BITS))]
    while any(waiting):
        spent = next(k for k, pairs in enumerate(waiting) if pairs)
        pairs = np.concatenate(waiting[spent], axis=1)
        waiting[spent] = [pairs[:, PAIRS_AT_ONCE:]] if pairs.shape[1] > PAIRS_AT_ONCE else []
        pairs = pairs[:, :PAIRS_AT_ONCE]
        changes = np.cumsum(np.diff(group, prepend=group[:1]) != 0)
        a, a_end, b, b_end, bit = pairs
        one_group = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (group[a] == group[b])
        a, a_end, b, b_end, bit = pairs = pairs[:, ~one_group]
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = np.bitwise_count(path[x] ^ path[y]) <= DIFFERING_BITS
        group = _joined(group, x[near], y[near])
        a, a_end, b, b_end, bit = pairs[:, ~single]
        if not len(a):
            continue
        a_mid = a + zeros[bit, a_end] - zeros[bit, a]
        b_mid = b + zeros[bit, b_end] - zeros[bit, b]
        same = a == b
        below = bit - 1
        for cost, rows, nodes in (
            (0, slice(None), (a, a_mid, b, b_mid)),
            (0, slice(None), (a_mid, a_end, b_mid, b_end)),
            (1, slice(None), (a, a_mid, b_mid, b_end)),
            (1, ~same, (a_mid, a_end, b, b_mid)),
        ):
            if spent + cost <= DIFFERING_BITS:
                down = np.stack([*nodes, below])[:, rows]
                down = down[:, (down[1] > down[0]) & (down[3] > down[2])]
                if down.shape[1]:
                    waiting[spent + cost].append(down)
    return group


def _joined(group: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``group`` after the groups of ``x`` and ``y`` became one, pair by pair."""
    while len(x):
        low, high = np.minimum(group[x], group[y]), np.maximum(group[x], group[y])
        group = group.copy()
        np.minimum.at(group, high, low)
        while not np.array_equal(group, up := group[group]):
            group = up
        left = group[x] != group[y]
        x, y = x[left], y[left]
    return group


def trie_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links ``(a, b)`` that connect every group of close fingerprints of a task.

    Rows ``(task, block, fingerprint)`` come sorted by task.
    """
    left = None
    for frame in frames:
        left = frame if left is None else pd.concat([left, frame])
        complete = left["task"] != left["task"].iloc[-1]
        yield _links(left[complete])
        left = left[~complete]
    if left is not None:
        yield _links(left)


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    task, fingerprints = rows["task"].to_numpy(), rows["fingerprint"].to_numpy()
    prints = fingerprints.view(np.uint64)
    turn = rows["block"].to_numpy().astype(np.uint64) * np.uint64(BLOCK_BITS)
    path = (prints >> turn) | (prints << (np.uint64(64) - turn) % np.uint64(64))
    # The block is now lowest; the bits above it are the way down the trie.
    path = path >> np.uint64(BLOCK_BITS)
    order = np.lexsort([path, task])
    found = order[close_groups(task[order], path[order])] if len(rows) else order
    linked = found != order
    return pd.DataFrame({"a": fingerprints[found[linked]], "b": fingerprints[order[linked]]})


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``prints(fingerprint)`` reachable over close ones."""
    in_block = F.array(*[
        F.struct(
            F.lit(k).alias("block"),
            (F.shiftrightunsigned("fingerprint", k * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1) * BLOCKS + k).alias("top"),
        )
        for k in range(BLOCKS)
    ])
    placed = prints.select("fingerprint", F.inline(in_block))
    # At most one row for each value of a block, so this side is small at any size of input.
    large = placed.groupBy("top").count().where(F.col("count") > PART_SIZE)
    parts = F.coalesce(F.ceil(F.col("count") / F.greatest(F.lit(PART_SIZE), F.col("count") / MAX_PARTS)), F.lit(1))
    dealt = placed.join(F.broadcast(large), "top", "left").withColumn("parts", parts)
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "parts")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    )
    task = (F.col("top") * 4096 + F.least("own", "other")) * 4096 + F.greatest("own", "other")
    return (
        dealt.where("parts = 1 OR own <> other")
        .select(task.alias("task"), "block", "fingerprint")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInPandas(trie_links, "a long, b long")
    )


def simhash_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``fingerprint`` is written as 16 hexadecimal digits. ``component_id`` is the
    smallest ``doc_id`` reachable over fingerprints that differ in at most
    ``DIFFERING_BITS`` bits. A-Z count as a-z. Null and empty texts and those of
    blanks have the fingerprint 0 and are linked like any other. A row with a
    null ``doc_id`` gets its group's smallest id, or null if the group has none.
    """
    checkpoint_root(docs.sparkSession)
    found = docs.select("doc_id", fingerprint_of().alias("fingerprint")).checkpoint()
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = group_by_links(close_links(prints.select("fingerprint"))).select(F.col("id").alias("fingerprint"), "group")
    groups = prints.join(groups, "fingerprint").checkpoint()
    lowest = groups.groupBy("group").agg(F.min("first").alias("lowest"))
    named = prints.join(groups.join(lowest, "group").select("fingerprint", "lowest"), "fingerprint", "left")
    named = named.select("fingerprint", F.least("first", "lowest").alias("component_id"))
    return found.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )

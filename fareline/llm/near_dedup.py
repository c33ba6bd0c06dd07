"""Groups of near-duplicate documents by SuperMinHash signatures.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least a limit. Signatures only find candidates; every link is
confirmed on the full sets, and a group is everything reachable over links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import encoded, mix, pieces, split_words, window_hashes, word_hashes
from fareline.operators.lookups import sized_broadcast
from fareline.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: 32 bands of 4 values miss a pair of similarity 0.75 about 5 times in a million.
BANDS, BAND_VALUES = 32, 4
#: Buckets with up to this many undecided members list their pairs. In larger ones
#: blocks of members are compared as a whole and only links are listed.
PAIRED_MEMBERS = 20
BLOCK_MEMBERS = 400


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A-Z count as a-z. A text of fewer than ``size`` words has its whole word
    sequence as its one shingle; a text without words has none.
    """
    out = []
    raw = encoded(texts, lower=True)
    for piece in pieces(raw):
        words = split_words(raw[piece])
        hashes = word_hashes(words)
        shingles, at = window_hashes(hashes, words.owner, size)
        bounds = np.searchsorted(words.owner[at], np.arange(len(words.counts) + 1))
        first = np.cumsum(words.counts) - words.counts
        for i, n in enumerate(words.counts):
            if 0 < n < size:
                own = hashes[first[i] : first[i] + n]
                out.append(window_hashes(own, np.zeros(n, dtype=np.int64), int(n))[0])
            else:
                own = np.sort(shingles[bounds[i] : bounds[i + 1]])
                out.append(own[np.diff(own, prepend=~own[:1]) != 0])
    return out


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``size`` values for each non-empty set.

    Every element visits the places of the signature in its own random order
    and offers ``step + random fraction`` at each step; a place keeps the
    smallest offer. Offers only grow, so a set is finished once all its places
    hold offers of past steps.
    """
    n = len(sets)
    elements = np.concatenate([*sets, np.zeros(0, dtype=np.uint64)])
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    best = np.full(n * size, np.iinfo(np.int64).max)
    order = np.zeros((0, size), dtype=np.uint16)
    for step in range(size):
        draw = mix(elements + np.uint64(0x9E3779B97F4A7C15 * (step + 1) % 2**64))
        offer = (step << 32) + (draw >> np.uint64(32)).astype(np.int64)
        pick = step + (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) % (size - step)
        rows = np.arange(len(order))
        place = pick if step == 0 else order[rows, pick].astype(np.int64)
        if step:
            order[rows, pick] = order[rows, step]
        np.minimum.at(best, owner * size + place, offer)
        open_sets = best.reshape(n, size).max(axis=1) >= (step + 1) << 32
        left = open_sets[owner]
        if not left.any():
            break
        if step == 0:
            order = np.tile(np.arange(size, dtype=np.uint16), (int(left.sum()), 1))
            order[np.arange(len(order)), pick[left]] = 0
        elif not left.all():
            order = order[left]
        elements, owner = elements[left], owner[left]
    return best.reshape(n, size)


def band_keys(signature: np.ndarray, bands: int, values: int) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal values in the same band."""
    parts = signature.reshape(len(signature), bands, values).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(values):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return key.view(np.int64)


SKETCH = "n long, set_a long, set_b long, bands array<long>"


def sketch(text: pd.Series) -> pd.DataFrame:
    """Each text's set size, a fingerprint of the set and its band keys."""
    out = []
    raw = text.tolist()
    for piece in pieces(encoded(raw)):
        sets = shingle_sets(raw[piece])
        full = [s for s in sets if len(s)]
        keys = iter(band_keys(signatures(full, BANDS * BAND_VALUES), BANDS, BAND_VALUES))
        for s in sets:
            a = int(mix(s).sum().view(np.int64)) if len(s) else 0
            b = int(mix(~s).sum().view(np.int64)) if len(s) else 0
            out.append((len(s), a, b, next(keys) if len(s) else None))
    return pd.DataFrame(out, columns=["n", "set_a", "set_b", "bands"])


def overlap(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """Sizes of the intersection and the union of two texts' shingle sets."""
    texts = pd.unique(pd.concat([a, b])).tolist()
    sets = dict(zip(texts, shingle_sets(texts), strict=True))
    out = []
    for x, y in zip(a, b, strict=True):
        x, y = sets[x], sets[y]
        common = len(np.intersect1d(x, y, assume_unique=True))
        out.append((common, len(x) + len(y) - common))
    return pd.DataFrame(out, columns=["common", "total"])


def links_between(sets: list[np.ndarray], groups: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of sets of different groups that are similar enough, by counting common elements of all at once."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, often = np.unique(values, return_inverse=True, return_counts=True)
    shared = often > 1
    code, owner = (np.cumsum(shared) - 1)[code[shared[code]]], owner[shared[code]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(shared.sum()), 2048):
        here = (code >= first) & (code < first + 2048)
        holds = np.zeros((len(sets), 2048), dtype=np.float32)
        holds[owner[here], code[here] - first] = 1
        common += holds @ holds.T
    sizes = np.array([len(s) for s in sets])
    total = sizes[:, None] + sizes - common
    similar = (100 * common >= SIMILARITY_PERCENT * total) & (groups[:, None] != groups)
    yield from np.argwhere(np.triu(similar, 1)).tolist()


def block_links(members: pd.DataFrame) -> pd.DataFrame:
    """The links ``(a, b)`` among the members ``(id, group, text)`` of one or two blocks."""
    members = members.drop_duplicates("id")
    ids, groups = members["id"].to_numpy(), members["group"].to_numpy()
    found = [(min(ids[i], ids[j]), max(ids[i], ids[j])) for i, j in links_between(shingle_sets(members["text"].tolist()), groups)]
    return pd.DataFrame(found, columns=["a", "b"])


def _compare(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``(a, b, common, total)`` of pairs of document ids, from their whole texts."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(sized_broadcast(ids), "doc_id", "left_semi")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return both.select("a", "b", F.pandas_udf(overlap, "common long, total long")("text_a", "text_b").alias("o")).select("a", "b", "o.*")


def group_by_links(links: DataFrame) -> DataFrame:
    """``(id, group)`` for every id in ``links(a, b)``: the smallest id reachable.

    Alternates two steps until nothing changes: every id's larger neighbours,
    then its smaller ones, are linked to the smallest id among them. Each step
    is an aggregate and a join, so no group is gathered in one place, and the
    number of steps follows the logarithm of the longest chain.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(low, "a")
        edges = (
            joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", F.col("low").alias("b")))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("group")).union(
                edges.select("b", "b").distinct()
            )
        state = now


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    ``component_id`` is the smallest ``doc_id`` of the document's group and
    ``kept`` marks that document. Documents without words form groups of their
    own. A row with a null ``doc_id`` gets a null ``component_id`` and is kept.
    Rows that repeat a ``doc_id`` count as one document.

    Documents with equal shingle sets are one class, compared once. In every
    bucket of a band all classes are compared with the smallest one. Classes
    that this leaves apart are then compared with each other and with those
    members of the bucket that can still reach the limit by the triangle
    inequality of the Jaccard distance. So a large group of copies costs one
    comparison for each copy, and no candidate link is lost.
    """
    checkpoint_root(docs.sparkSession)
    sketches = docs.select("doc_id", F.pandas_udf(sketch, SKETCH)("text").alias("s")).select("doc_id", "s.*").checkpoint()
    named = sketches.where("doc_id IS NOT NULL AND n > 0")
    classes = named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"))
    members = (
        named.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("id"), "n", F.explode("bands").alias("bucket"))
        .distinct()
    )
    centers = members.groupBy("bucket").agg(F.min("id").alias("center"), F.count("*").alias("size")).where("size > 1")
    members = members.join(centers.select("bucket", "center"), "bucket").checkpoint()

    star = members.where("id <> center").select(F.col("center").alias("a"), F.col("id").alias("b")).distinct()
    compared = _compare(star, docs).groupBy("a", "b").agg(F.max("common").alias("common"), F.max("total").alias("total"))
    compared = compared.checkpoint()
    is_link = F.expr(f"100 * common >= {SIMILARITY_PERCENT} * total")
    links = compared.where(is_link).select("a", "b")

    groups = group_by_links(links)
    small, large = _undecided(members, compared, groups)
    more = _compare(small, docs).where(is_link).select("a", "b").union(_compare_blocks(large, docs)).checkpoint()
    if not more.isEmpty():
        groups = group_by_links(links.union(more))

    found = classes.join(groups, "id", "left").select(
        "set_a", "set_b", F.coalesce("group", "id").alias("component_id")
    )
    return (
        sketches.drop("bands")
        .join(found, ["set_a", "set_b"], "left")
        .select(
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.when(F.col("n") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .otherwise(F.col("doc_id"))
            .alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _undecided(members: DataFrame, compared: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What may still be linked across groups: pairs ``(a, b)`` of small buckets, and the
    members ``(bucket, id, group, size)`` of large ones."""
    far = 1 - SIMILARITY_PERCENT / 100 + 1e-9
    placed = (
        members.join(groups, "id", "left")
        .join(groups.select(F.col("id").alias("center"), F.col("group").alias("main")), "center", "left")
        .join(compared.select(F.col("a").alias("center"), F.col("b").alias("id"), "common", "total"), ["center", "id"], "left")
        .where("id <> center")
        .select(
            "bucket",
            "id",
            "n",
            F.coalesce("group", "id").alias("group"),
            F.coalesce("main", "center").alias("main"),
            (1 - F.col("common") / F.col("total")).alias("distance"),
        )
        .checkpoint()
    )
    outer = placed.where("group <> main")
    reach = outer.groupBy("bucket").agg(F.min("distance").alias("nearest"))
    near = placed.join(reach, "bucket").where((F.col("group") != F.col("main")) | (F.col("distance") >= F.col("nearest") - far))
    sizes = near.groupBy("bucket").agg(F.count("*").alias("size"), F.min("group").alias("low"), F.max("group").alias("high"))
    near = near.join(sizes.where("low <> high").select("bucket", "size"), "bucket").checkpoint()
    few = near.where(F.col("size") <= PAIRED_MEMBERS)
    pairs = (
        few.alias("x")
        .join(few.alias("y"), F.expr("x.bucket = y.bucket AND x.id < y.id AND x.group <> y.group"))
        .where(F.abs(F.col("x.distance") - F.col("y.distance")) <= far)
        .where(f"100 * least(x.n, y.n) >= {SIMILARITY_PERCENT} * greatest(x.n, y.n)")
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .distinct()
    )
    return pairs, near.where(F.col("size") > PAIRED_MEMBERS).select("bucket", "id", "group", "size")


def _compare_blocks(members: DataFrame, docs: DataFrame) -> DataFrame:
    """The links among the members of each large bucket, every two blocks of it in a task of their own."""
    blocks = F.ceil(F.col("size") / BLOCK_MEMBERS)
    own = F.pmod(F.xxhash64("id"), blocks)
    sent = members.withColumn("own", own).select(
        "bucket", "id", "group", "own", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    )
    ids = members.select(F.col("id").alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(sized_broadcast(ids), "doc_id", "left_semi")
    return (
        sent.select("bucket", "id", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .join(texts.withColumnRenamed("doc_id", "id"), "id")
        .groupBy("bucket", "low", "high")
        .applyInPandas(block_links, "a long, b long")
        .select(F.coalesce("a", F.lit(0)).alias("a"), F.coalesce("b", F.lit(0)).alias("b"))  # never null, as ids are
        .distinct()
    )

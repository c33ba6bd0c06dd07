"""SimHash groups against fingerprints and links worked out one by one."""

import random

import numpy as np
import pytest
import xxhash

from fareline.llm import simhash
from tests.llm.rows import ODD_TEXTS, clashing, documents, made_up_texts


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The place of the first member of each one's group."""
    group = list(range(len(prints)))
    for i, x in enumerate(prints):
        for j in range(i):
            if (x ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def rows_of(docs):
    return {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs).collect()}


def expected(texts):
    prints = [plain_fingerprint(t) for t in texts]
    return {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, plain_groups(prints), strict=True))}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + made_up_texts(60, seed=4)
    for text in made_up_texts(6, seed=5):
        for _ in range(12):
            words = text.upper().split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append("  ".join(words))
    want = expected(texts)
    assert len({g for _, g in want.values()}) < len(texts)
    assert rows_of(clashing(documents(spark, texts))) == want


def test_no_documents_and_missing_ids(spark):
    assert rows_of(documents(spark, [])) == {}
    rows = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "x")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.simhash_groups(rows).collect())
    assert found == [(0, 0), (0, 7), (7, 7), (7, 7)]


@pytest.mark.parametrize("flips", [2, 5, 9])
def test_links_of_a_dense_subtrie_connect_what_brute_force_connects(spark, monkeypatch, flips):
    """Random fingerprints around few centres, dealt in many small parts."""
    monkeypatch.setattr(simhash, "PART_SIZE", 40)
    rng = random.Random(flips)
    centres = [rng.getrandbits(64) for _ in range(5)]
    prints = set(centres)
    for _ in range(600):
        x = rng.choice(centres)
        for bit in rng.sample(range(64), rng.randint(1, flips)):
            x ^= 1 << bit
        prints.add(x)
    prints = sorted(prints)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    place = {p: i for i, p in enumerate(signed)}
    group = list(range(len(prints)))
    for a, b in ((place[r.a], place[r.b]) for r in links):
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == plain_groups(prints)


def test_a_long_text_is_read_in_stretches(monkeypatch):
    text = "\n".join(made_up_texts(40, seed=8)).encode()
    whole = simhash.fingerprint(text)
    cut = simhash.stretches
    monkeypatch.setattr(simhash, "stretches", lambda text, between: cut(text, between, 50))
    assert simhash.fingerprint(text) == whole
    assert whole == np.array([plain_fingerprint(text.decode())], dtype=np.uint64).view(np.int64)[0]

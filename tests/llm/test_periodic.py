"""Periodic runs against a search that tries every period at every word."""

import random

import pytest

from fareline.llm import periodic
from tests.llm.rows import ODD_TEXTS, clashing, documents, made_up_texts


def plain_runs(text):
    words = (text or "").encode().split()
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, q, b - a) for (a, b), q in found.items())


def plain_collapse(text):
    words, runs = (text or "").encode().split(), plain_runs(text)
    cut = {i for a, q, length in runs for i in range(a + q, a + length)}
    return b" ".join(w for i, w in enumerate(words) if i not in cut).decode()


def repeating_texts(seed):
    """Made up: stretches with different periods, whole and broken, next to each other and nested."""
    rng = random.Random(seed)
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 4)):
            block = [rng.choice("ab") if rng.random() < 0.5 else str(rng.randint(0, 40)) for _ in range(rng.choice([1, 2, 3, 7, 8, 15, 16, 17, 31, 33, 70]))]
            if rng.random() < 0.3:
                block = block[:3] * 10 + block
            words += block * rng.randint(1, 6) + block[: rng.randint(0, len(block))]
            words += ["x"] * rng.randint(0, 30)
        texts.append("\n".join(words))
    return texts


def found_in(docs):
    rows = periodic.collapse_runs(docs).collect()
    return {r.doc_id: ([(a.start, a.period, a.length) for a in r.runs], r.collapsed) for r in rows}


@pytest.mark.parametrize("cells", [periodic.TILE_CELLS, 64])
def test_tiles_of_any_size_give_the_runs_of_brute_force(cells, monkeypatch):
    """Fragments are stitched here in plain Python, as the job does it by text and period."""
    monkeypatch.setattr(periodic, "TILE_CELLS", cells)
    texts = [t.encode() for t in repeating_texts(1)]
    parts = {}
    for text, period, start, stop in periodic.text_fragments(texts):
        for t, q, a, b in zip(text.tolist(), period.tolist(), start.tolist(), stop.tolist(), strict=True):
            parts.setdefault((t, q), []).append((a, b))
    found = [{} for _ in texts]
    for (t, q), stretches in sorted(parts.items()):
        joined = []
        for a, b in sorted(stretches):
            if joined and a <= joined[-1][1]:
                joined[-1][1] = max(b, joined[-1][1])
            else:
                joined.append([a, b])
        for a, b in joined:
            if b + q - a >= max(24, 3 * q):
                found[t].setdefault((a, b + q), q)
    assert [sorted((a, q, b - a) for (a, b), q in f.items()) for f in found] == [plain_runs(t.decode()) for t in texts]


def test_runs_and_collapsed_texts_equal_brute_force(spark, monkeypatch):
    texts = ODD_TEXTS + repeating_texts(2) + made_up_texts(5) + [None, "same", " ".join(["w"] * 3000)]
    docs = clashing(documents(spark, texts)).withColumn("Runs", periodic.F.lit("own"))
    assert found_in(docs) == {i: (plain_runs(t), plain_collapse(t)) for i, t in enumerate(texts)}


def test_no_documents_and_repeated_rows_without_id(spark):
    assert found_in(documents(spark, [])) == {}
    rows = spark.createDataFrame([(None, "a b " * 20)] * 3, "doc_id long, text string")
    assert [(len(r.runs), r.collapsed) for r in periodic.collapse_runs(rows).collect()] == [(1, "a b")] * 3


def test_many_runs_are_joined_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(periodic, "BROADCAST_RUNS", 0)
    texts = repeating_texts(3)[:9]
    assert found_in(documents(spark, texts)) == {i: (plain_runs(t), plain_collapse(t)) for i, t in enumerate(texts)}

"""Operators with an exact answer, against plain Python over the same rows."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from fareline.llm import decontamination, line_dedup, mixing, near_dedup, quality, queries, resharding
from pyspark.sql import functions as F
from tests.llm.rows import ODD_TEXTS, clashing, documents, made_up_texts

BLANK_RUN = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    made = made_up_texts(150)
    notice = "  Shared NOTICE of many pages. "
    shared = [f"{t}\n{notice if i % 2 else notice.lower()}\n{t[:20]}" for i, t in enumerate(made[:40])]
    # Copies of one text with some words changed: some are similar enough to each other, some are not.
    near = [re.sub(r" \w+", lambda m, i=i: f" new{i}" if hash((i, m.start())) % 60 < i % 6 else m[0], made[3] * 3) for i in range(45)]
    return [*ODD_TEXTS, *made, *shared, *near, *([made[5]] * 60)]


def test_shared_lines(spark, texts):
    got = line_dedup.drop_shared_lines(clashing(documents(spark, texts))).collect()
    key = lambda line: fold(line.strip(" \t\n\x0b\x0c\r"))
    found = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    for row in got:
        lines = (texts[row.doc_id] or "").split("\n")
        rest = [x for x in lines if not key(x) or found[key(x)] < line_dedup.MIN_DOCUMENTS]
        assert (row.n_lines, row.n_dropped, row.text) == (len(lines), len(lines) - len(rest), "\n".join(rest))
    assert len(got) == len(texts) and any(row.n_dropped for row in got)


def test_shared_lines_in_several_passes(spark, texts, monkeypatch):
    docs = documents(spark, texts)
    once = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_shared_lines(docs).collect()}
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 5)
    monkeypatch.setattr(line_dedup, "PASS_KEYS", 10)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_shared_lines(docs).collect()} == once


def test_hash_index_is_minimal_and_knows_only_its_keys():
    keys = [f"line {i}".encode() for i in range(5000)]
    hashes = line_dedup._hashes(keys)
    shard = line_dedup.build_shard(hashes[:, 0], hashes[:, 1], line_dedup.np.arange(1, 5001))
    assert shard.find(hashes[:, 0], hashes[:, 1]).tolist() == list(range(1, 5001))
    assert len(shard.counts) == 5000
    other = line_dedup._hashes([f"other {i}".encode() for i in range(5000)])
    assert not shard.find(other[:, 0], other[:, 1]).any()


def shingle_set(text):
    words = BLANK_RUN.findall(fold(text))
    return frozenset([tuple(words)] if 0 < len(words) < 5 else [tuple(words[k : k + 5]) for k in range(len(words) - 4)])


def groups_by_hand(sets):
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = defaultdict(list)
    for i, own in enumerate(sets):
        common = Counter(j for s in own for j in holders[s])
        for j, n in common.items():
            if 100 * n >= 75 * (len(own) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in own:
            holders[s].append(i)
    return [find(i) for i in range(len(sets))]


@pytest.mark.parametrize(("paired", "block"), [(20, 400), (0, 3)])
def test_near_duplicates(spark, texts, monkeypatch, paired, block):
    monkeypatch.setattr(near_dedup, "PAIRED_MEMBERS", paired)
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", block)
    got = {r.doc_id: r for r in near_dedup.near_duplicates(clashing(documents(spark, texts))).collect()}
    sets = [shingle_set(t) for t in texts]
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    expected = groups_by_hand(sets)
    assert [got[i].component_id for i in range(len(texts))] == expected
    assert [got[i].kept for i in range(len(texts))] == [i == c for i, c in enumerate(expected)]


def test_near_duplicate_chain_that_only_neighbours_link(spark):
    """Each text shares most words with the next one but few with the last one."""
    words = " ".join(made_up_texts(40, seed=5, vocabulary=5000)).split()[:700]
    chain = [" ".join(words[k * 12 : k * 12 + 200]) for k in range(30)]
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(documents(spark, chain)).collect()}
    assert [got[i] for i in range(30)] == groups_by_hand([shingle_set(t) for t in chain])
    assert set(got.values()) == {0}


def test_signatures_estimate_similarity():
    np = near_dedup.np
    a = near_dedup.mix(np.arange(0, 900, dtype=np.uint64))
    b = near_dedup.mix(np.arange(100, 1000, dtype=np.uint64))
    x, y = near_dedup.signatures([np.sort(a), np.sort(b)], 1024)
    assert abs((x == y).mean() - 0.8) < 0.05


def test_groups_of_links(spark):
    links = [(i, i + 1) for i in range(0, 50)] + [(200, 101), (101, 300), (77, 77)]
    got = {r.id: r.group for r in near_dedup.group_by_links(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, 101: 101, 200: 101, 300: 101}


@pytest.mark.parametrize("limit", [decontamination.BROADCAST_ROWS, 0])
def test_benchmark_passages(spark, texts, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", limit)
    made = made_up_texts(30, seed=2)
    items = [*made[:20], "Two words", "x", "...", None, "same words same words same words same words same words same", made[1]]
    inside = [f"{texts[20]} {items[i]}, {texts[21]}" for i in range(8)] + [made[2][: len(made[2]) // 2], "two   WORDS", "two"]
    texts = [*texts, *inside]
    table = spark.createDataFrame([(f"i{k}", t) for k, t in enumerate(items)], "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.contaminated(clashing(documents(spark, texts)), table).collect()}
    windows = defaultdict(set)
    for k, item in enumerate(items):
        words = PLAIN_WORD.findall(fold(item))
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[i : i + 10])].add(f"i{k}")
    for i, text in enumerate(texts):
        words = PLAIN_WORD.findall(fold(text))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    found |= own
        row = got[i]
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (len(words), len(hit), sorted(found), bool(hit))
    assert sum(r.contaminated for r in got.values()) > 8


def test_texts_are_not_shuffled_to_confirm_passages(spark):
    rare = spark.createDataFrame([("two", 0, 2)], "word string, offset int, length int")
    found = decontamination.listed_passages(documents(spark, ["Two words, two", None, "two", "x ÉTÉ TWO ÉTÉ"]), rare)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert sorted((r.doc_id, r.start, r.words) for r in found.collect()) == [
        (0, 1, ["two", "words"]), (0, 3, ["two"]), (2, 1, ["two"]), (3, 3, ["two", "ÉtÉ"])
    ]


def test_capital_greek_words_are_found_whatever_follows(spark):
    text = "ΟΔΟΣ.ΑΒΓ ΛΟΓΟΣ ΜΕΡΟΣ.ΟΔΟΣ ΤΕΛΟΣ"
    docs = documents(spark, [text, f"x ΠΟΛΟΣ.{text}.y"])
    items = spark.createDataFrame([("i", text), ("j", "ΠΟΛΟΣ")], "item_id string, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {0: (6, ["i"]), 1: (7, ["i", "j"])}


def test_benchmark_passages_in_documents_without_id(spark):
    item, other = made_up_texts(2, seed=2)
    docs = documents(spark, [f"so {item}", other, f"and {item}"]).withColumn("doc_id", F.when(F.col("doc_id") == 2, 2))
    found = decontamination.contaminated(docs, spark.createDataFrame([("i", item)], "item_id string, text string")).collect()
    n = len(PLAIN_WORD.findall(fold(item)))
    assert sorted((r.doc_id or 0, r.n_hit, r["items"], r.contaminated) for r in found) == [(0, 0, [], False), (0, n, ["i"], True), (2, n, ["i"], True)]


def test_quality_counts(spark, texts):
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in quality.judge(clashing(docs), docs.where("doc_id % 3 = 0")).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = BLANK_RUN.findall(text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if BLANK_RUN.search(line)]
        row = got[i]
        assert tuple(row.rules)[:5] == (
            len(words),
            sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(covered),
        )
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_even_shards(spark, texts):
    docs = clashing(documents(spark, [*texts[:6], *texts[7:], *made_up_texts(600, seed=4)]))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    got = resharding.reshard(docs, F.pmod(F.xxhash64("source"), F.lit(4)), size, 8).collect()
    held, slots = Counter(), defaultdict(list)
    for r in got:
        held[r.shard] += r.size
        slots[r.shard].append(r.slot)
    total = sum(held.values())
    assert len(got) == docs.count() and sorted(held) == list(range(8))
    assert all(abs(n - total / 8) < 0.03 * total / 8 for n in held.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    least = sum(max(0, n - total / 8) for n in Counter({k: sum(r.size for r in got if r.old_shard == k) for k in range(4)}).values())
    assert sum(r.size for r in got if r.shard != r.old_shard) < 1.05 * least


def test_rewritten_shards_hold_each_document_once(spark, tmp_path):
    folder = str(tmp_path / "shards")
    docs = clashing(documents(spark, [None, *made_up_texts(300)]))
    old = docs.withColumn("shard", F.when(F.col("doc_id") < 200, 0).otherwise(F.col("doc_id").cast("int") % 3))
    old.repartition("shard").write.parquet(f"{folder}/first")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    expected = sorted((r.doc_id, r.text or "", r.size) for r in docs.collect())
    for run in range(3):
        before = set(resharding.shard_files(spark, folder))
        resharding.rewrite_shards(spark, folder, size, 4)
        if run == 1:  # a stopped run leaves files that no complete list names
            docs.withColumn("shard", F.lit(0)).write.parquet(f"{folder}/files-stopped")
        now = resharding.read_shards(spark, folder)
        assert sorted((r.doc_id, r.text or "", r.size) for r in now.collect()) == expected
        held = Counter({r.shard: r.n for r in now.groupBy("shard").agg(F.sum(size).alias("n")).collect()})
        assert len(held) == 4 and max(held.values()) < 1.1 * min(held.values())
    assert before & set(resharding.shard_files(spark, folder))


def test_even_shards_are_files(spark, tmp_path, monkeypatch):
    shards = str(tmp_path / "shards")
    monkeypatch.setattr(queries, "new_work_dir", lambda *_: shards)
    docs = documents(spark, [None, "", *made_up_texts(900)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.even_shards(spark, str(tmp_path)).collect()
    held = resharding.read_shards(spark, shards).collect()
    assert sorted((r.doc_id, r.shard) for r in held) == sorted((r.doc_id, r.shard) for r in got)
    assert sorted((r.doc_id, r.text or "-") for r in held) == sorted((r.doc_id, r.text or "-") for r in docs.collect())
    assert {r.shard for r in got} == set(range(queries.SHARDS)) and any(r.shard != r.old_shard for r in got)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    planned = resharding.reshard(docs, F.pmod(F.xxhash64("source"), F.lit(queries.SHARDS)), size, queries.SHARDS).collect()
    assert sorted((r.doc_id, r.shard, r.slot) for r in got) == sorted((r.doc_id, r.shard, r.slot) for r in planned)


def test_even_shards_of_no_documents(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.even_shards(spark, str(tmp_path)).collect() == []


def test_cheapest_flow():
    flow = resharding.minimum_cost_flow([10, 4], [7, 7], [[1, 5], [0, 1]])
    assert [sum(row) for row in flow] == [10, 4] and [sum(c) for c in zip(*flow, strict=True)] == [7, 7]
    assert sum(f * c for row, costs in zip(flow, [[1, 5], [0, 1]], strict=True) for f, c in zip(row, costs, strict=True)) == 7 + 15 + 4


def targets_by_hand(sizes):
    """Shares the total by weight, capping sources until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[k % 3] for k, s in enumerate(names)}
    left, out = float(sum(sizes.values())), {}
    while len(out) < len(names):
        rest = [s for s in names if s not in out]
        share = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        full = [s for s in rest if share[s] > 3 * sizes[s]]
        if not full:
            return {**out, **share}
        for s in full:
            out[s] = 3.0 * sizes[s]
            left -= out[s]
    return out


def test_source_mix(spark, texts):
    texts = [*texts, *made_up_texts(900, seed=9)]
    sources = [None if i % 17 == 0 else "empty" if i < 4 else f"s{min(i % 23, 5)}" for i in range(len(texts))]
    docs = documents(spark, texts, sources)
    got = mixing.mix_sources(clashing(docs)).collect()
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in got:
        assert r.size == len(BLANK_RUN.findall(texts[r.doc_id] or "")) and 0 <= r.rounds <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.rounds
        longest[r.source] = max(longest[r.source], r.size)
    expected = targets_by_hand(sizes)
    assert len(got) == len(texts)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    for s, target in expected.items():
        assert abs(taken[s] - target) <= longest[s] / 2 + 1
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert {r.doc_id: r.rounds for r in again} == {r.doc_id: r.rounds for r in got}


def test_kept_hash_is_of_the_utf8_text(spark):
    row = line_dedup.drop_shared_lines(documents(spark, ["é\nx"])).select(F.sha2("text", 256).alias("h")).first()
    assert row.h == hashlib.sha256("é\nx".encode()).hexdigest()

"""Stages of the corpus pipeline on documents that share an id or have none."""

import random

import pytest

import corpus_pipeline
from fareline.llm import near_dedup
from tests.llm.rows import clashing, documents, made_up_texts


def with_ids(spark, rows):
    """Documents with these ``(doc_id, text)``."""
    return clashing(spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], documents(spark, []).schema))


def kept(docs):
    return sorted(((r.doc_id or 0, r.text) for r in docs.collect()))


def test_copies_are_told_apart_by_id_and_text(spark):
    a, b, c, d = made_up_texts(4, seed=6)
    docs = with_ids(spark, [(3, a), (5, a), (5, b), (7, c), (7, c), (None, c), (None, d), (None, d)])
    assert kept(corpus_pipeline.keep_one_of_copies(spark, docs, "")) == sorted([(3, a), (5, b), (7, c), (0, d)])


def test_only_the_text_with_a_benchmark_passage_is_dropped(spark, tmp_path):
    item, a, b = made_up_texts(3, seed=7)
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = with_ids(spark, [(5, f"so {item}"), (5, a), (None, f"and {item}"), (None, b)])
    assert kept(corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))) == sorted([(5, a), (0, b)])


def write_tables(spark, folder, docs, good, item):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in good], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_all_stages_in_order_with_columns_of_any_name(spark, tmp_path, monkeypatch):
    """Copies that only a second round of comparisons links, one document with a benchmark passage."""
    monkeypatch.setattr(near_dedup, "PAIRED_MEMBERS", 0)
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 3)
    rng = random.Random(4)
    texts = [t for t in made_up_texts(120, seed=11) if len(t.split()) > 60]
    n = len(texts)
    for base in texts[:6]:
        for _ in range(8):
            words = base.split(" ")
            for _ in range(2):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    item = texts[n - 1]
    docs = clashing(documents(spark, [*texts, "too short", None]))
    write_tables(spark, str(tmp_path), docs, range(n), item)
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in out}
    assert ids and n - 1 not in ids and ids <= set(range(len(texts)))
    sets = near_dedup.shingle_sets([texts[i] for i in sorted(ids)])
    assert not list(near_dedup.links_between(sets, near_dedup.np.arange(len(sets))))
    assert {r.kept for r in out} == {r.draw for r in out} == {"own"}
    assert len({r.shard for r in out}) > 1


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_without_documents(spark, tmp_path, stage):
    docs = clashing(documents(spark, []))
    write_tables(spark, str(tmp_path), docs, [1], "some words")
    assert stage(spark, docs, str(tmp_path)).count() == 0

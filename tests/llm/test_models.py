"""Learned operators on held-out rows, and token counts and licence notices by hand."""

import random

from fareline.llm import language, licenses, line_dedup, near_dedup, quality, token_counts, toxicity
from pyspark.sql import functions as F
from tests.llm.rows import ODD_TEXTS, documents, made_up_texts


def test_toxic_words_are_learned(spark):
    """Made up: half the texts hold one of three invented insults."""
    rng = random.Random(3)
    texts = [t if i % 2 else f"{t} {rng.choice(['zzgrub', 'qqwort', 'xxfleb'])} {t[:30]}" for i, t in enumerate(made_up_texts(400))]
    docs = documents(spark, [*texts, *ODD_TEXTS])
    label = F.when(F.col("doc_id") < 300, (F.col("doc_id") % 2 == 0).cast("int"))
    found = docs.select("doc_id", toxicity.toxicity_of(docs.withColumn("toxic", label)).alias("t")).collect()
    held_out = [r for r in found if 300 <= r.doc_id < 400]
    assert sum((r.t.score >= 0.3) == (r.doc_id % 2 == 0) for r in held_out) >= 97
    assert len(found) == 400 + len(ODD_TEXTS) and all(0 <= r.t.score <= 1 for r in found)


def test_toxic_words_in_any_script_and_next_to_punctuation(spark):
    """Made up: invented insults inside a clause without blanks, after a shared first half, and after punctuation."""
    rng = random.Random(5)
    clause = lambda: "".join(rng.choices("天地人你我他大小上下来去山水火木金土日月", k=30))
    makers = [
        lambda toxic: f"{clause()}{'龘靐' if toxic else ''}{clause()}",
        lambda toxic: " ".join([*rng.choices(["дом", "река", "грубый", "лес"], k=20), "грубзяк" if toxic else "грубый", "поле"]),
        lambda toxic: " ".join([*rng.choices(["home", "river", "wood", "you"], k=20), "you/zzgrub" if toxic else "you/me", "...“river”"]),
    ]
    for make in makers:
        docs = documents(spark, [make(i % 2 == 0) for i in range(400)])
        label = F.when(F.col("doc_id") < 300, (F.col("doc_id") % 2 == 0).cast("int"))
        found = docs.select("doc_id", toxicity.toxicity_of(docs.withColumn("toxic", label)).alias("t")).where("doc_id >= 300").collect()
        assert sum((r.t.score >= 0.3) == (r.doc_id % 2 == 0) for r in found) >= 97


def test_rare_toxic_labels_count_in_full(spark, monkeypatch):
    """Made up: 8 of 400 texts hold an invented insult, and few labelled texts are sampled."""
    monkeypatch.setattr(toxicity, "CALIBRATION_DOCUMENTS", 20)
    docs = documents(spark, [t if i % 50 else f"{t} zzgrub" for i, t in enumerate(made_up_texts(400))])
    model = toxicity.fit(docs.withColumn("toxic", (F.col("doc_id") % 50 == 0).cast("int")))
    assert model.toxic_share == 8 / 400


def test_maximal_runs():
    assert [r[:2] for r in toxicity.best_runs(toxicity.np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0]))] == [(0, 1), (2, 3), (4, 11)]


def test_languages_of_mixed_texts(spark):
    a, b = made_up_texts(120, seed=1), [t.translate(str.maketrans("abdeikl", "zwxyvqj")) for t in made_up_texts(120, seed=2)]
    docs = documents(spark, [*a, *b]).withColumn("lang", F.when(F.col("doc_id") < 120, "aa").otherwise("bb"))
    asked = documents(spark, [a[0], b[0], f"{a[1]} {a[2]} {a[3]} {b[1]}", None, "", "12 !"])
    got = [r.l for r in asked.select("doc_id", language.language_of(docs).alias("l")).orderBy("doc_id").collect()]
    assert [x.lang for x in got] == ["aa", "bb", "aa", "und", "und", "und"]
    assert got[2].langs == ["aa", "bb"] and got[0].langs == ["aa"]


def test_token_counts_are_greedy():
    letters = {(ord(c),) for c in "abc"}
    machine = token_counts.automaton({*letters, (256,), tuple(b"ab"), tuple(b"abcab"), (*b"cc", 256)})
    assert [machine.count(w) for w in (b"abcab", b"abcac", b"abcc", b"aab", b"x")] == [1, 4, 2, 2, 0]


def test_notices_with_their_wording():
    text = "About\nThis work is licensed under the GNU General Public License,\nversion 3.\nLicensed under CC BY-SA 4.0."
    assert [n.license for n in licenses.find_notices(text)] == ["GPL-3.0", "CC-BY-SA-4.0"]
    assert licenses.find_notices("released under the mit license")[0].differences == ()
    assert licenses.find_notices("A driving license is needed.") == [] == licenses.find_notices(None)


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert near_dedup.near_duplicates(docs).count() == 0
    assert line_dedup.drop_shared_lines(docs).count() == 0
    assert quality.judge(docs, docs).count() == 0
    assert docs.select(language.language_of(docs), toxicity.toxicity_of(docs.withColumn("toxic", F.lit(1)))).count() == 0

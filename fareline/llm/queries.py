"""Each corpus operator as a job over a folder of tables: ``(spark, folder)``
to a report with one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import (
    decontamination,
    language,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    resharding,
    simhash,
    token_counts,
    toxicity,
)
from fareline.session import new_work_dir

TOXIC_FROM = 0.3
SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept from training: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, with its toxic passages."""
    docs = _table(spark, folder, "documents")
    labelled = toxicity.with_label(docs, _table(spark, folder, "labels"), "toxic")
    labelled = labelled.withColumn("toxic", F.when(~held_out(), F.col("toxic")))
    found = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_of(labelled).alias("t"))
    return found.select(
        "doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"), "t.passages"
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, how many of them many documents share, and a hash of the rest."""
    kept = line_dedup.drop_shared_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licence notices in its text."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", licenses.notices_of().alias("notices")).withColumn("n_notices", F.size("notices"))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of equal bytes, from a folder of shards by source whose files are rewritten."""
    by_source = F.pmod(F.xxhash64("source"), F.lit(SHARDS)).cast("int")
    docs = _table(spark, folder, "documents").withColumn("shard", by_source)
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    shards = new_work_dir(spark, "shards")
    resharding.write_shards(docs, f"{shards}/by-source")
    resharding.rewrite_shards(spark, shards, size, SHARDS)
    placed = resharding.read_shards(spark, shards, docs.schema).select(
        "doc_id", size.alias("size"), F.crc32("text").alias("text_crc32"), "shard", by_source.alias("old_shard")
    )
    return resharding.with_slots(placed).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside passages of benchmark items."""
    found = decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it is the one kept."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language, its share of the words, and all its languages."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", held_out().alias("held_out"), language.language_of(docs.where(~held_out())).alias("l"))
    return found.select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.share").alias("score"), "l.langs"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("rounds")).alias("taken"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    judged = quality.judge(_table(spark, folder, "documents").select("doc_id", "text"), trusted)
    return judged.select("doc_id", "rules.*", "base_failed", "kept")


def token_totals(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's number of tokens under a vocabulary file.

    Without one it takes ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return _table(spark, folder, "documents").select("doc_id", token_counts.tokens_of(spark, path).alias("t")).select(
        "doc_id", "t.*"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of close ones."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))

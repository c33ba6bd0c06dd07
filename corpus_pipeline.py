"""From raw documents to sharded training data, one stage after the other.

Each stage takes the documents that the one before left and decides over all of
them. ``run`` writes every stage's result as Parquet below the session's
checkpoint folder, so a failed stage can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import decontamination, mixing, near_dedup, quality, resharding
from fareline.operators.lookups import sized_broadcast
from fareline.session import new_work_dir

SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _packed(docs: DataFrame) -> DataFrame:
    """What operators read, and the whole row beside it, safe from columns that they add."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("__row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops short and repetitive documents and those unlike trusted ones."""
    trusted = _table(spark, sf_dir, "labels").where("quality = 1")
    return quality.judge(_packed(docs), trusted).where("kept").select("__row.*")


def _key() -> Column:
    """Tells documents apart by id and text, as one id may stand for several texts."""
    return F.xxhash64("doc_id", "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` less the documents whose key is in ``keys(key)``."""
    return docs.join(sized_broadcast(keys.select(F.col("key").alias("__key"))), _key() == F.col("__key"), "left_anti")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near-duplicates.

    Of rows that repeat both id and text one stays. A null id counts as the largest.
    """
    found = near_dedup.near_duplicates(docs.select(_key().alias("doc_id"), "text"))
    found = found.select(F.col("doc_id").alias("key"), "component_id", "kept").distinct().checkpoint()
    shared = found.where("NOT kept").select("component_id").distinct()
    members = found.join(sized_broadcast(shared), "component_id", "left_semi").select("key", "component_id").checkpoint()
    rows = docs.select("doc_id", _key().alias("key")).groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")).checkpoint()
    named = members.join(rows, "key").checkpoint()
    first = named.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "key"))["key"].alias("first"))
    copies = named.join(sized_broadcast(first), "component_id").where("key <> first").select("key").checkpoint()
    left = _without(docs, copies)
    repeated = rows.where("rows > 1").select("key").checkpoint()
    if repeated.isEmpty():
        return left
    once = left.withColumn("__key", _key()).join(sized_broadcast(repeated.withColumnRenamed("key", "__key")), "__key", "left_semi")
    return _without(left, repeated).unionByName(once.dropDuplicates(["__key"]).drop("__key"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = decontamination.contaminated(docs.select(_key().alias("doc_id"), "text"), _table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("contaminated").select(F.col("doc_id").alias("key")).distinct().checkpoint())


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats each document as often as the mix of sources takes it."""
    mixed = mixing.mix_sources(_packed(docs)).where("rounds > 0")
    return mixed.select("__row", F.explode(F.sequence(F.lit(1), "rounds"))).select("__row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's shard and its place there; shards by source become equal in bytes."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return resharding.reshard(docs, F.pmod(F.xxhash64("source"), F.lit(SHARDS)), size, SHARDS)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

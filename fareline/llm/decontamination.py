"""Benchmark passages in documents, by a prefix-filtered join of words.

A passage is any window of consecutive words of a benchmark item. A document that
holds a window holds its rarest word, so only documents' uses of those words are
joined; each gives one place where the window may start. Places outside the text
fall away, and the others are confirmed word by word. All steps are DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.lookups import fits_broadcast, sized_broadcast
from fareline.session import checkpoint_root

WINDOW_WORDS = 10
#: Words are runs of ASCII digits and letters and all characters beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Windows, candidates or words sent to every executor at most; more are joined by shuffle.
BROADCAST_ROWS = 200_000
#: Joins ``(doc_id, key)`` with ``(of, of_key)``; documents without an id are told apart by their text.
SAME_DOCUMENT = "doc_id <=> of AND key = of_key"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str | Column) -> Column:
    """The words of a text, A-Z as a-z; none for null."""
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(folded, F.lit(WORD), F.lit(0))


def loose_words(text: str | Column) -> Column:
    """As ``words_of``, with all letters in lower case: faster, and good enough to find candidates.

    No letter changes into a character that ends a word, so places agree.
    """
    return F.regexp_extract_all(_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _lower(text: Column) -> Column:
    """Lower case that does not depend on what stands next to a letter: a sigma is always σ."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def item_windows(items: DataFrame) -> DataFrame:
    """``(item_id, words)``: every window of every item; a shorter item is one window."""
    words = items.select("item_id", words_of(F.col("text")).alias("all")).where(F.size("all") > 0)
    last = F.greatest(F.size("all") - WINDOW_WORDS + 1, F.lit(1))
    return words.select(
        "item_id",
        F.explode(F.transform(F.sequence(F.lit(1), last), lambda i: F.slice("all", i, WINDOW_WORDS))).alias("words"),
    ).distinct()


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """``(word, offset, length)``: each window's word with the fewest uses in ``docs``.

    Windows that agree in these three are looked for together.
    """
    placed = (
        windows.select("words")
        .distinct()
        .select("words", F.posexplode("words").alias("offset", "word"))
        .withColumn("word", _lower(F.col("word")))
    )
    vocabulary = placed.select("word").distinct()
    used = docs.select(F.explode(loose_words(F.col("text"))).alias("word"))
    uses = used.join(sized_broadcast(vocabulary, BROADCAST_ROWS), "word", "left_semi").groupBy("word").agg(F.count("*").alias("uses"))
    return (
        placed.join(uses, "word")  # a word that no document uses rules its windows out below
        .groupBy("words")
        .agg(F.count("*").alias("found"), F.min(F.struct("uses", "word", "offset")).alias("rarest"))
        .where(F.col("found") == F.size("words"))
        .select("rarest.word", "rarest.offset", F.size("words").alias("length"))
        .distinct()
    )


def listed_passages(docs: DataFrame, rare: DataFrame) -> DataFrame:
    """``(doc_id, key, start, words)``: the places of documents where a window may start.

    ``rare`` is looked up on every executor while the words of a text are listed, so
    the text itself is at hand for each place and never shuffled.
    """
    loose = docs.select("doc_id", "text", F.xxhash64("text").alias("key"), loose_words(F.col("text")).alias("loose"))
    plain = F.octet_length("text") == F.length("text")  # ASCII alone, where both kinds of words are the same
    start = F.col("at") - F.col("offset") + 1
    # The optimizer may take words before it drops the places that lie ahead of the text.
    words = F.slice("all", F.greatest(start, F.lit(1)), F.col("length"))
    return (
        loose.select("doc_id", "key", "loose", F.when(plain, F.col("loose")).otherwise(words_of(F.col("text"))).alias("all"))
        .select("doc_id", "key", "all", F.posexplode("loose").alias("at", "word"))
        .join(F.broadcast(rare), "word")
        .where(F.col("at") >= F.col("offset"))
        .select("doc_id", "key", start.alias("start"), words.alias("words"))
    )


def joined_passages(docs: DataFrame, rare: DataFrame) -> DataFrame:
    """As ``listed_passages``, for more rare words than executors can hold: words are
    shuffled to them, and the places found are joined with the texts."""
    key = F.xxhash64("text")
    starts = (
        docs.select("doc_id", key.alias("key"), F.posexplode(loose_words(F.col("text"))).alias("at", "word"))
        .join(rare, "word")
        .where(F.col("at") >= F.col("offset"))
        .groupBy("doc_id", "key")
        .agg(F.collect_set(F.struct((F.col("at") - F.col("offset") + 1).alias("start"), "length")).alias("starts"))
        .select(F.col("doc_id").alias("of"), F.col("key").alias("of_key"), "starts")
        .checkpoint()
    )
    candidates = starts.agg(F.sum(F.size("starts"))).first()[0] or 0
    # Each candidate's words, read from the whole text; places near its end may give shorter ones.
    return (
        docs.withColumn("key", key)
        .join(F.broadcast(starts) if candidates <= BROADCAST_ROWS else starts, F.expr(SAME_DOCUMENT))
        .select("doc_id", "key", "starts", words_of(F.col("text")).alias("all"))
        .select(
            "doc_id",
            "key",
            F.explode(
                F.transform("starts", lambda s: F.struct(s["start"].alias("start"), F.slice("all", s["start"], s["length"]).alias("words")))
            ).alias("p"),
        )
        .select("doc_id", "key", "p.start", "p.words")
    )


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document's words inside benchmark passages.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a passage), ``items``
    (sorted ids, as text, of the items whose passages occur) and ``contaminated``.
    A null text has no words. Rows that repeat a document get equal results, and
    items with equal ids count as one; a null id is not listed.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    windows = item_windows(items).checkpoint()
    rare = rarest_words(windows, docs).checkpoint()
    passages = listed_passages(docs, rare) if fits_broadcast(rare, BROADCAST_ROWS) else joined_passages(docs, rare)
    hits = passages.join(sized_broadcast(windows, BROADCAST_ROWS), "words").checkpoint()
    return _summary(docs, hits)


def _summary(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """One row per document from its passages ``hits(doc_id, key, start, words, item_id)``."""
    in_order = Window.partitionBy("doc_id", "key").orderBy("start", F.col("end"))
    spans = hits.select("doc_id", "key", "start", (F.col("start") + F.size("words")).alias("end")).distinct()
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    own = F.greatest(F.col("end") - F.greatest("start", F.coalesce(covered, F.lit(0))), F.lit(0))
    words = spans.withColumn("own", own).groupBy("doc_id", "key").agg(F.sum("own").alias("n_hit"))
    ids = hits.groupBy(F.col("doc_id").alias("of"), F.col("key").alias("of_key")).agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    found = words.join(ids, F.expr(SAME_DOCUMENT)).select("of", "of_key", "n_hit", "items")
    return (
        docs.select("doc_id", F.xxhash64("text").alias("key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
        .join(sized_broadcast(found, BROADCAST_ROWS), F.expr(SAME_DOCUMENT), "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )

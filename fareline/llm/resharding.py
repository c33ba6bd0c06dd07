"""Moving documents between shards so that all shards hold equally many bytes.

A minimum-cost flow over the old shards' sizes and the new shards' capacities says
how many bytes go from each old shard to each new one, and moves no more than it
must. Blocks of documents of about the same size carry it out: the large documents
of a shard stay first, so the borders between transfers fall on small ones.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.session import checkpoint_root

#: Blocks that the documents of one size class (a power of two) in a shard are split into.
CLASS_BLOCKS = 256

#: What names a block.
BLOCK = ["old_shard", "__class", "__block"]


def minimum_cost_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """How much goes from each supply to each capacity at the least total cost.

    Repeatedly fills the cheapest path through the flow so far. There are as many
    nodes as shards. The capacities must hold all supplies.
    """
    n, m = len(supply), len(capacity)
    flow = [[0] * m for _ in range(n)]
    left, room = list(supply), list(capacity)
    while any(left):
        # Cheapest known way from a supply with something left to each supply and capacity.
        to_old = [0 if x else float("inf") for x in left]
        to_new = [float("inf")] * m
        from_old, from_new = [-1] * n, [-1] * m
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if to_old[i] + cost[i][j] < to_new[j]:
                        to_new[j], from_new[j], changed = to_old[i] + cost[i][j], i, True
                    if flow[i][j] and to_new[j] - cost[i][j] < to_old[i]:
                        to_old[i], from_old[i], changed = to_new[j] - cost[i][j], j, True
        end = min((j for j in range(m) if room[j]), key=lambda j: to_new[j])
        path, j = [], end
        while True:
            i = from_new[j]
            path.append((i, j, 1))
            if from_old[i] < 0:
                break
            j = from_old[i]
            path.append((i, j, -1))
        amount = min(left[i], room[end], *(flow[a][b] for a, b, sign in path if sign < 0))
        for a, b, sign in path:
            flow[a][b] += sign * amount
        left[i] -= amount
        room[end] -= amount
    return flow


def transfers(sizes: dict[int, int], n_shards: int) -> list[tuple[int, int, int, int]]:
    """``(old, shard, start, end)``: which stretch of each old shard's bytes goes where.

    Every new shard gets an equal part of the total. Keeping a byte in its shard costs
    nothing and moving it costs 1. What stays comes first.
    """
    old = sorted(sizes)
    total = sum(sizes.values())
    capacity = [total // n_shards + (k < total % n_shards) for k in range(n_shards)]
    flow = minimum_cost_flow([sizes[i] for i in old], capacity, [[int(i != k) for k in range(n_shards)] for i in old])
    out = []
    for i, row in zip(old, flow, strict=True):
        start = 0
        for k in sorted(range(n_shards), key=lambda k: (k != i, k)):
            if row[k]:
                out.append((i, k, start, start + row[k]))
                start += row[k]
    return out


def _in_blocks(docs: DataFrame) -> DataFrame:
    """``docs``, which have ``old_shard`` and ``size``, with the other columns that name their block."""
    return docs.withColumns(
        {
            "__class": -F.floor(F.log2("size")).cast("int"),
            "__block": F.pmod(F.xxhash64("doc_id"), F.lit(CLASS_BLOCKS)).cast("int"),
        }
    )


def _assign(docs: DataFrame, old_shard: Column, size: Column, n_shards: int) -> DataFrame:
    """``docs`` with ``old_shard``, ``size`` and ``shard``, their block and the block's first slot.

    Only blocks are shuffled, so whole texts stay in the task that reads them.
    """
    checkpoint_root(docs.sparkSession)
    placed = _in_blocks(docs.withColumns({"old_shard": old_shard.cast("int"), "size": size.cast("long")}))
    blocks = placed.groupBy(*BLOCK).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).checkpoint()
    sizes = {r["old_shard"]: r["bytes"] for r in blocks.groupBy("old_shard").agg(F.sum("bytes").alias("bytes")).collect()}
    moves = docs.sparkSession.createDataFrame(transfers(sizes, n_shards), "of int, shard int, start long, end long")
    in_old = Window.partitionBy("old_shard").orderBy("__class", "__block")
    middle = F.sum("bytes").over(in_old) - F.col("bytes") / 2
    plan = (
        blocks.withColumn("middle", middle)
        .join(F.broadcast(moves), F.expr("old_shard = of AND middle >= start AND middle < end"))
        .select(*BLOCK, "shard", _first_slot().alias("__first"))
    )
    return placed.drop("shard", "slot").join(F.broadcast(plan), BLOCK)


def _first_slot() -> Column:
    """The slot of a block's first document, from the ``rows`` of all blocks of its shard."""
    return F.sum("rows").over(Window.partitionBy("shard").orderBy(*BLOCK)) - F.col("rows")


def _with_slot(docs: DataFrame) -> DataFrame:
    in_block = Window.partitionBy("shard", *BLOCK).orderBy(F.xxhash64("doc_id"), "doc_id")
    slot = F.col("__first") + F.row_number().over(in_block) - 1
    return docs.withColumn("slot", slot).drop("__class", "__block", "__first")


def reshard(docs: DataFrame, old_shard: Column, size: Column, n_shards: int) -> DataFrame:
    """``docs`` with ``old_shard``, ``size``, ``shard`` and ``slot``, its place in the shard from 0 on.

    ``old_shard`` is an integer from 0 on and ``size`` at least 1. Documents are ordered
    by size class and a hash of ``doc_id``, so reruns agree; rows that repeat one may swap
    slots. Columns of these names are replaced.
    """
    return _with_slot(_assign(docs, old_shard, size, n_shards))


def with_slots(docs: DataFrame) -> DataFrame:
    """Documents read from their shards with ``slot``, as ``reshard`` numbers them.

    They have ``shard``, the ``old_shard`` they came from and their ``size``.
    """
    placed = _in_blocks(docs)
    blocks = placed.groupBy("shard", *BLOCK).agg(F.count("*").alias("rows"))
    first = blocks.select("shard", *BLOCK, _first_slot().alias("__first"))
    return _with_slot(placed.join(F.broadcast(first), ["shard", *BLOCK]))


def write_shards(docs: DataFrame, folder: str) -> None:
    """Write ``docs`` to the new ``folder``, each to a file of its ``shard``."""
    docs.withColumn("in_shard", F.col("shard")).write.partitionBy("in_shard").parquet(folder)


def shard_files(spark: SparkSession, folder: str) -> list[str]:
    """The files that hold the documents of a shard folder now.

    They are named by the newest complete list that ``rewrite_shards`` left below
    ``_lists``; before its first run they are all files of the folder.
    """
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_lists/*/_SUCCESS")
    lists = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    newest = max((f.getPath().getParent().toString() for f in lists), default=None)
    if newest:
        return sorted(r.file for r in spark.read.schema("file string").parquet(newest).collect())
    return _files_below(spark, folder)


def _files_below(spark: SparkSession, folder: str) -> list[str]:
    docs = spark.read.schema("shard int").option("recursiveFileLookup", True).parquet(folder)
    return sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())


def read_shards(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """The documents of a shard folder, each once. One without documents needs a ``schema``."""
    files = shard_files(spark, folder)
    if schema is None:
        return spark.read.parquet(*files)
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def rewrite_shards(spark: SparkSession, folder: str, size: Column, n_shards: int) -> None:
    """Spread the documents of ``folder`` evenly over ``n_shards`` shards.

    The files hold all columns, each document's ``shard`` among them. A file that loses a
    document is written anew without those that leave, which go to new files of their
    shards; all others stay as they are. New files go to a folder of their own, and one list of
    the files that count from then on is written last. A run that stops
    before leaves the earlier list in force. Files that no longer count are kept.
    Only documents that leave their shard are shuffled.
    """
    old = shard_files(spark, folder)
    if not old:
        return
    docs = spark.read.parquet(*old)
    kept = docs.withColumns({"__whole": F.struct("*"), "__file": F.col("_metadata.file_path")})
    placed = _assign(kept, F.col("shard"), size, n_shards)
    leaves = F.col("shard") != F.col("old_shard")
    files = placed.groupBy("__file").agg(F.bool_or(leaves).alias("changed")).collect()
    changed = [(f["__file"],) for f in files if f.changed]
    if not changed:
        return
    run = f"{folder}/files-{uuid.uuid4().hex}"
    rows = placed.join(F.broadcast(spark.createDataFrame(changed, "__file string")), "__file", "left_semi")
    for part, docs in (("stayed", rows.where(~leaves)), ("moved", rows.where(leaves).hint("rebalance", "shard"))):
        write_shards(docs.select("__whole.*", F.col("shard").alias("__to")).withColumn("shard", F.col("__to")).drop("__to"), f"{run}/{part}")
    now = [f["__file"] for f in files if not f.changed] + _files_below(spark, run)
    name = f"{time.time_ns():020d}"
    spark.createDataFrame([(f,) for f in now], "file string").coalesce(1).write.parquet(f"{folder}/_lists/{name}")

"""The reusable operators on small made-up tables."""

from pyspark.sql import functions as F

from fareline.operators import lookups, ranking


def test_lookup_beyond_the_size_limit_shuffles_and_agrees(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")], "k long, v string")
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (4, "four")], "id long, name string")
    small = lookups.lookup(fact, dim, "k", "id", {"name": "name"}, how="left")
    plan_small = small._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = lookups.lookup(fact, dim, "k", "id", {"name": "name"}, how="left", broadcast_limit=2)
        plan_large = large._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan_small
        assert "BroadcastHashJoin" not in plan_large and "SortMergeJoin" in plan_large
        assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, large.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_fits_broadcast_counts_at_most_the_limit(spark):
    df = spark.range(10)
    assert lookups.fits_broadcast(df, 10)
    assert not lookups.fits_broadcast(df, 9)


def test_rows_at_max_keeps_ties_and_copies(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (2, 5.0), (3, 1.0), (4, None)], "id int, v double")
    assert sorted(r.id for r in ranking.rows_at_max(df, "v").collect()) == [1, 2, 2]
    empty = spark.createDataFrame([(1, None)], "id int, v double")
    assert ranking.rows_at_max(empty, "v").count() == 0


def test_rows_at_group_max(spark):
    df = spark.createDataFrame(
        [("x", 1, 3.0), ("x", 2, 3.0), ("x", 3, 1.0), ("y", 4, None), ("y", 5, 2.0), ("z", 6, None), (None, 7, 9.0)],
        "g string, id int, v double",
    )
    got = sorted(r.id for r in ranking.rows_at_group_max(df, ["g"], "v").collect())
    assert got == [1, 2, 5]


def test_best_row_per_group_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", 5.0, None, 1), ("a", 5.0, "b", 2), ("a", 4.0, "a", 3), ("b", None, "a", 4), ("b", -1.0, None, 5)],
        "g string, v double, t string, id int",
    )
    best = ranking.best_row_per_group(df, ["g"], [("v", "desc"), ("t", "asc")])
    got = {r["g"]: r["id"] for r in best.collect()}
    assert got == {"a": 2, "b": 5}
    assert best.columns[-4:] == ["g", "v", "t", "id"]


def test_top_k_and_ranks_to_columns(spark):
    df = spark.createDataFrame(
        [("a", 1, 10), ("a", 2, 30), ("a", 3, 30), ("a", 4, 5), ("b", 9, 1)], "g string, item int, n int"
    )
    ranked = ranking.top_k_per_group(df, ["g"], [F.desc("n"), F.asc("item")], 3)
    wide = ranking.ranks_to_columns(ranked, ["g"], "Rank", "item", ["first", "second", "third"])
    got = {r.g: (r.first, r.second, r.third) for r in wide.collect()}
    assert got == {"a": (2, 3, 1), "b": (9, None, None)}

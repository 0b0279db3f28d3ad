"""Dense surrogate keys: equal to a brute-force rank, whatever the partitioning."""

import random

from pyspark.sql import functions as F

from marquee.operators.keys import dense_ids, rank_by_order, rank_by_two_keys


def test_rank_by_order_matches_sort(spark):
    rnd = random.Random(7)
    keys = rnd.sample(range(1, 10**9), 5000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string")
    for parts in (1, 3, 17):
        ranked = rank_by_order(df.repartition(parts), "k", "id", start=100, buckets=7)
        got = {r.k: r.id for r in ranked.collect()}
        expected = {k: 101 + i for i, k in enumerate(sorted(keys))}
        assert got == expected


def test_rank_within_groups(spark):
    rows = [(g, v) for g in ("a", "b", "c") for v in range(0, 300, 3 if g == "a" else 1)]
    df = spark.createDataFrame(rows, "g string, v long")
    ranked = rank_by_order(df, "v", "r", group_cols=["g"], buckets=5).collect()
    for g in ("a", "b", "c"):
        vals = sorted((r.v, r.r) for r in ranked if r.g == g)
        assert [r for _, r in vals] == list(range(1, len(vals) + 1))


def test_rank_ties_give_distinct_ranks(spark):
    df = spark.createDataFrame([(1,)] * 50 + [(2,)] * 50, "k long")
    ids = sorted(r.id for r in rank_by_order(df, "k", "id", buckets=4).collect())
    assert ids == list(range(1, 101))


def test_dense_ids_are_dense_and_repeatable(spark):
    names = [f"name {i}" for i in range(2000)] + ["Żółw", "ß", ""]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    first = {r.n: r.id for r in dense_ids(df.repartition(3), "n", "id", start=10).collect()}
    again = {r.n: r.id for r in dense_ids(df.repartition(11), "n", "id", start=10).collect()}
    assert first == again
    assert sorted(first.values()) == list(range(11, 11 + len(names)))


def test_rank_by_two_keys(spark):
    rows = [(b, r) for b in (3, 1, 2) for r in range(b * 10, b * 10 + 40)]
    df = spark.createDataFrame(rows, "b int, r long")
    got = {(x.b, x.r): x.id for x in rank_by_two_keys(df, "b", "r", "id", start=5).collect()}
    expected = {k: 6 + i for i, k in enumerate(sorted(rows))}
    assert got == expected

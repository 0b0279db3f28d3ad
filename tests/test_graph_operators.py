"""Graph operators on chains, whose labels have the longest way to travel, and on odd inputs."""

import random

import pytest

from marquee.operators.graph import bfs_hops, connected_components, weighted_pagerank


def chains(spark, lengths, seed):
    """Separate chains over shuffled ids, and the smallest id of each vertex's chain."""
    ids = list(range(sum(lengths)))
    random.Random(seed).shuffle(ids)
    edges, smallest = [], {}
    for n in lengths:
        chain, ids = ids[:n], ids[n:]
        edges += zip(chain, chain[1:])
        smallest |= dict.fromkeys(chain, min(chain))
    vertices = spark.createDataFrame([(v,) for v in smallest], "id long")
    return vertices, spark.createDataFrame(edges, "src long, dst long"), smallest


@pytest.mark.parametrize("lengths", [[300], [3000, 1, 2, 40]])
def test_components_of_long_chains(spark, lengths):
    vertices, edges, smallest = chains(spark, lengths, seed=len(lengths))
    assert {r.id: r.label for r in connected_components(vertices, edges).collect()} == smallest


def test_components_with_loops_repeats_and_no_edges(spark):
    vertices = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    edges = spark.createDataFrame([("b", "b"), ("c", "b"), ("b", "c"), ("c", "b")], "src string, dst string")
    assert {tuple(r) for r in connected_components(vertices, edges).collect()} == {("a", "a"), ("b", "b"), ("c", "b")}
    assert {tuple(r) for r in connected_components(vertices, edges.limit(0)).collect()} == {(x, x) for x in "abc"}


def test_hops_reach_the_end_of_a_chain(spark):
    vertices = spark.createDataFrame([(i,) for i in range(15)], "id long")
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)], "src long, dst long")
    assert {r.id: r.hops for r in bfs_hops(vertices, edges, 0).collect()} == {i: i for i in range(13)}


def test_ranks_without_vertices_or_edges(spark):
    vertices = spark.createDataFrame([(1,), (2,)], "id long")
    no_edges = spark.createDataFrame([], "src long, dst long, w long")
    assert {tuple(r) for r in weighted_pagerank(vertices, no_edges).collect()} == {(1, 0.5), (2, 0.5)}
    assert weighted_pagerank(vertices.limit(0), no_edges).collect() == []

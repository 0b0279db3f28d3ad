"""Collaboration graph jobs against brute-force Python over the same rows."""

import pytest

import graph_reference as ref
from marquee import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_graph_jobs(spark, data_root, folder):
    path = str(data_root / folder)
    rows_file = f"{path}/movie_rows.parquet"
    comps = {r.person_name: (r.component, r.size) for r in jobs.collaboration_components(spark, path).collect()}
    assert comps == ref.components(rows_file)
    hops = {r.person_name: r.hops for r in jobs.collaboration_distance(spark, path).collect()}
    assert hops == ref.distances(rows_file)
    ranks = {r.person_name: r.rank for r in jobs.person_influence_rank(spark, path).collect()}
    expected = ref.pagerank(rows_file)
    assert set(ranks) == set(expected)
    assert max(abs(ranks[k] - expected[k]) / expected[k] for k in expected) < 1e-3
    assert abs(sum(ranks.values()) - 1.0) < 1e-6

"""Connected components: chains, hot nodes and odd edges."""

import random

from strata.operators.components import connected_components


def test_long_chain_in_any_order_is_one_component(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10_000), 300)
    edges = [tuple(rng.sample([a, b], 2)) for a, b in zip(ids, ids[1:])]
    got = connected_components(spark, spark.createDataFrame(edges, "src long, dst long")).collect()
    assert sorted(r.node for r in got) == sorted(ids)
    assert {r.component for r in got} == {min(ids)}


def test_hot_node_self_links_and_nulls(spark):
    edges = [(5, i) for i in range(100, 2100)] + [(7, 7), (None, 3), (3, None), (1, 2), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(edges, "src long, dst long"))
           .collect()}
    assert got == {5: 5, **{i: 5 for i in range(100, 2100)}, 1: 1, 2: 1}


def test_no_edges(spark):
    assert connected_components(spark, spark.createDataFrame([], "src long, dst long")).count() == 0

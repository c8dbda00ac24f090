"""Connected components against a union-find, on shapes that spread labels slowly."""

import random

import churnscope.operators.clusters as clusters


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def components(spark, edges):
    df = spark.createDataFrame(edges, "x long, y long")
    return dict(map(tuple, clusters.connected_components(df, "x", "y").collect()))


def test_shuffled_chain_settles_in_few_rounds(spark, monkeypatch):
    rounds, star_round = [], clusters._star_round
    monkeypatch.setattr(clusters, "_star_round", lambda e: rounds.append(1) or star_round(e))
    nodes = list(range(10_000))
    random.Random(7).shuffle(nodes)
    assert set(components(spark, list(zip(nodes, nodes[1:]))).values()) == {0}
    assert len(rounds) < 40


def test_random_graphs_with_loops_and_repeats(spark):
    pick = random.Random(3)
    edges = [(pick.randrange(-50, 400), pick.randrange(-50, 400)) for _ in range(250)]
    edges += edges[:20] + [(900, 900)]
    assert components(spark, edges + [(None, 1), (2, None)]) == union_find(edges)


def test_no_edges(spark):
    assert components(spark, []) == {}

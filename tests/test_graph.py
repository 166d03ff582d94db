import pytest

from lodestar.operators.graph import NoConvergence, connected_components


def test_small_graph_with_isolated_vertex(spark):
    # Made-up graph: a ring of four, a pair linked both ways, a self link, and a vertex alone.
    vertices = spark.createDataFrame([(i,) for i in (11, 12, 13, 14, 20, 21, 30, 40)], "id long")
    edges = spark.createDataFrame([(14, 11), (11, 12), (13, 12), (13, 14), (21, 20), (20, 21), (30, 30)], "src long, dst long")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got == {11: 11, 12: 11, 13: 11, 14: 11, 20: 20, 21: 20, 30: 30, 40: 40}


def test_ids_only_in_edges_connect(spark):
    vertices = spark.createDataFrame([(10,), (20,)], "id long")
    edges = spark.createDataFrame([(10, 5), (5, 20)], "src long, dst long")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got[10] == got[20] == 5


def test_long_chain_and_round_limit(spark):
    n = 40
    vertices = spark.createDataFrame([(i,) for i in range(n)], "id long")
    edges = spark.createDataFrame([(i + 1, i) for i in range(n - 1)], "src long, dst long")
    got = {r.component for r in connected_components(vertices, edges).collect()}
    assert got == {0}
    with pytest.raises(NoConvergence):
        connected_components(vertices, edges, max_rounds=1).collect()

"""Components of long chains, shared keys and nodes without links."""

from vitalspark.operators.graph import connected_components, pair_components


def test_long_chain_settles(spark):
    n = 3000
    chain = [((i * 7919) % n, ((i + 1) * 7919) % n) for i in range(n - 1)]
    got = pair_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert len(got) == n and {r.component for r in got} == {0}


def test_shared_keys_link_nodes(spark):
    links = spark.createDataFrame(
        [("c", 1), ("b", 1), ("b", 2), ("d", 2), ("x", 3), ("y", None), ("z", None)],
        "node string, key long")
    nodes = spark.createDataFrame([(n,) for n in "bcdxyzz"], "node string")
    got = {r.node: r.component for r in connected_components(links, nodes).collect()}
    assert got == {"b": "b", "c": "b", "d": "b", "x": "x", "y": "y", "z": "z"}


def test_no_links(spark):
    assert pair_components(spark.createDataFrame([], "a long, b long")).count() == 0

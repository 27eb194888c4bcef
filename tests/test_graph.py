from collections import defaultdict
from random import Random

from pyspark.sql import functions as F

from clickloom.operators.graph import BipartiteGraph, connected_components
from tests.compare import collect_sorted


def test_connected_components_match_reference_on_chain_star_and_random_edges(spark):
    rng = Random(0)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(-1, n) for n in range(100, 200)]
        + [(500, 500), (0, 1)]
    )
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)]
    expected = []
    for edge in map(set, edges):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    actual = defaultdict(list)
    for node, component in collect_sorted(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(map(sorted, expected))


def test_high_degree_node_is_sharded_and_messages_each_neighbour_once(
    spark, tiny_slices
):
    edges = spark.range(600).select(
        F.col("id").alias("leaf"), (F.col("id") >= 590).cast("long").alias("hub")
    )
    graph = BipartiteGraph(edges, ("leaf", "hub"))
    assert (
        graph.links.groupBy("hub", "hub_shard").count().agg(F.max("count")).first()[0]
        < 100
    )

    messages = graph.send(
        graph.gather("hub", size=F.count("*")), "hub", size=F.sum("size")
    )
    assert collect_sorted(messages, "leaf", "size") == [
        (leaf, 590 if leaf < 590 else 10) for leaf in range(600)
    ]

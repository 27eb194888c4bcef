"""Iterative graph algorithms on edge list DataFrames."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.sequences import get_rows_per_slice
from clickloom.session import run_concurrently
from clickloom.sources.scratch import materialize

_STEPS_PER_PLAN = 5
_PASSES_BY_ID = 2


class BipartiteGraph:
    """A bipartite graph prepared for iterative message passing.

    ``edges`` has one row per pair of the two ``sides`` columns, plus any edge attributes. To avoid skew,
    a high-degree node's edges are salted into shards and its value is replicated to each shard, so no
    single task processes all of them. Each node carries its degree as ``<side>_degree``.
    """

    def __init__(self, edges: DataFrame, sides: tuple[str, str]):
        edges = materialize(edges)
        self._other = dict(zip(sides, reversed(sides)))
        degrees = (
            edges.groupBy(side).agg(F.count("*").alias(f"{side}_degree"))
            for side in sides
        )
        num_edges, *nodes = run_concurrently(
            edges.sparkSession,
            edges.count,
            *(partial(materialize, df) for df in degrees),
        )
        self._per_shard = get_rows_per_slice(edges.sparkSession, num_edges)
        self.nodes = dict(zip(sides, nodes))
        for side, other_side in self._other.items():
            shard = F.pmod(F.xxhash64(other_side), self._shards(side))
            edges = edges.join(self.nodes[side], side).withColumn(
                f"{side}_shard", shard
            )
        self.links = materialize(edges)

    def gather(self, side: str, **aggregates: Column) -> DataFrame:
        """Aggregate the edges of each node on one side."""
        return self._per_node(self.links, side, aggregates)

    def send(self, values: DataFrame, side: str, **aggregates: Column) -> DataFrame:
        """Send the ``values`` of one side's nodes along their edges and aggregate per destination node."""
        shard = F.explode(F.sequence(F.lit(0), self._shards(side) - 1))
        replicated = values.withColumn(f"{side}_shard", shard).drop(f"{side}_degree")
        return self._per_node(
            self.links.join(replicated, [side, f"{side}_shard"]),
            self._other[side],
            aggregates,
        )

    @staticmethod
    def iterate(
        values: DataFrame, step: Callable[[DataFrame], DataFrame], num_iterations: int
    ) -> DataFrame:
        """Apply ``step`` repeatedly, materializing periodically to truncate the lineage.

        Steps between materializations form one plan, in which Spark shuffles the edges only once per side.
        """
        for iteration in range(num_iterations):
            values = step(
                materialize(values)
                if iteration and iteration % _STEPS_PER_PLAN == 0
                else values
            )
        return values

    def _shards(self, side: str) -> Column:
        return F.ceil(F.col(f"{side}_degree") / self._per_shard)

    @staticmethod
    def _per_node(
        edges: DataFrame, side: str, aggregates: dict[str, Column]
    ) -> DataFrame:
        return edges.groupBy(side, f"{side}_degree").agg(
            *(value.alias(name) for name, value in aggregates.items())
        )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge of a two-column edge list in both directions, as ``node`` and ``neighbour``."""
    src, dst = map(F.col, edges.columns)
    directed_edges = (
        F.struct(node.alias("node"), neighbour.alias("neighbour"))
        for node, neighbour in ((src, dst), (dst, src))
    )
    return edges.select(F.inline(F.array(*directed_edges)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node picks as its representative
    the node with the lowest hash among itself and its neighbours, and the resulting self-loops are
    dropped. Paths of any length take a logarithmic number of passes. The first passes order by node ID
    instead, which immediately resolves the common case: components in which every node is adjacent to
    the one with the lowest ID.
    """
    src, dst = edges.columns
    mappings = []
    while not mappings or not edges.isEmpty():
        min_endpoint = F.least(
            *(
                _precedence(endpoint, len(mappings))
                for endpoint in ("node", "neighbour")
            )
        )
        representatives = materialize(
            symmetrize_edges(edges)
            .groupBy("node")
            .agg(F.min(min_endpoint)["id"].alias("leader"))
        )
        edges = materialize(
            _relabel(_relabel(edges, src, representatives), dst, representatives)
            .where(F.col(src) != F.col(dst))
            .distinct()
        )
        mappings.append(representatives)

    # Later passes are smaller, so compose the mappings from the last pass back to the first.
    components = reduce(
        lambda acc, mapping: materialize(_relabel(mapping, "leader", acc)),
        reversed(mappings),
    )
    return components.withColumnRenamed("leader", "component")


def _precedence(node_col: str, pass_index: int) -> Column:
    node_hash = (
        F.xxhash64(node_col, F.lit(pass_index))
        if pass_index >= _PASSES_BY_ID
        else F.lit(0)
    )
    return F.struct(node_hash.alias("chance"), F.col(node_col).alias("id"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "new_label"), column, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )

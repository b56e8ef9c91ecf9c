"""Connected components of a graph given as an edge table.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
group-by and a join on the edge table, the edge count never grows, and the
number of rounds is logarithmic in the component size. The edges are
checkpointed to the shared folder after every star to keep plans short and
to survive lost executors. Nodes are compared with their natural order, so
each component's label is its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.skew import join_one_per_key
from lendmart.sources import storage


def _pairs(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Each row's ``pairs`` of columns as edges ``u, v``."""
    edges = F.array(*[F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in pairs])
    return rows.select(F.explode(edges).alias("edge")).select("edge.u", "edge.v")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbourhood member.

    Edges run from their larger to their smaller node.
    """
    low = _pairs(edges, ("u", "v"), ("v", "u")).groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    up = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    return join_one_per_key(up, low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    # One projection rather than a union, one side of which is empty once only stars are left.
    return _pairs(join_one_per_key(edges, low, "u"), ("u", "m"), ("v", "m")).where("u <> v").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free hash of an edge set: equal for equal sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label each node of ``edges(u, v)`` with its component's smallest node.

    Returns ``(node, component)`` for every node that has at least one edge
    to another node. The rounds end when the edges no longer change; the
    count of rounds grows with the logarithm of the largest component, and
    ``max_rounds`` only guards against an endless loop: reaching it raises,
    it never returns unfinished labels.
    """
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    current = storage.checkpointed(down.where(F.col("u") != F.col("v")).distinct())
    seen = _fingerprint(current)
    for _ in range(max_rounds):
        if seen[0] == 0:
            break
        current = storage.checkpointed(_small_star(storage.checkpointed(_large_star(current))))
        before, seen = seen, _fingerprint(current)
        if seen == before:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # The edges are stars now: one edge from each member to its component's smallest node.
    roots = current.select("v").distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select(F.col("v").alias("node"), F.col("v").alias("component"))
    )

"""Graph algorithms implemented with joins and aggregations.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor failure to one step. Adjacency lists are never collected: partial aggregation
reduces high-degree nodes, and adaptive query execution splits their skewed join partitions.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillstream.workspace import materialize, materialize_with_metric

# A high-degree node merges into its neighbour with the smallest hash. Reusing the seed for several
# iterations lets the remaining neighbours merge into that node too.
USES_PER_HASH = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` of the undirected integer edges (`a`, `b`).

    The label is one of the component's node ids. Nodes that have only self-loops are excluded.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): every node merges into the
    neighbour with the smallest hash. Each new hash removes a constant fraction of the nodes, so
    even a long chain converges in a logarithmic number of iterations.
    """
    mappings = []
    for iteration in count():
        canonical_edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, num_edges = materialize_with_metric(
            canonical_edges.distinct(), "edges", F.count("*")
        )
        if not num_edges:
            break
        mapping = materialize(
            _merge_targets(edges, seed=iteration // USES_PER_HASH), "merges"
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
            edges = edges.withColumn(endpoint, col("component")).drop("component")

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""

    def hash_node(col_name: str) -> Column:
        return xxhash64(lit(seed), col_name)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_node.alias("winner")
        )
        .groupBy("node")
        .agg(min_by("winner", hash_node("winner")).alias("component"))
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank `score` of each `node` of the directed edges (`source`, `target`).

    Scores sum to 1. Duplicate edges add weight. Dangling nodes, which have no outgoing edges,
    distribute their score evenly across all nodes.
    """
    weights = materialize(edges.groupBy("source", "target").count(), "links")
    endpoints = expr("stack(2, source, count, target, 0L) AS (node, links_out)")
    out_degrees = (
        weights.select(endpoints)
        .groupBy("node")
        .agg(F.sum("links_out").alias("links_out"))
    )
    nodes, num_nodes = materialize_with_metric(out_degrees, "nodes", F.count("*"))
    transitions = weights.join(nodes, weights.source == nodes.node).selectExpr(
        "node", "target", "count / links_out AS share"
    )
    transitions = materialize(transitions, "shares")

    # Each score is a common base plus the contributions from incoming edges. Rank not propagated
    # along edges is distributed evenly, so a single sum per iteration determines the next base.
    base_score = 1 / max(num_nodes, 1)
    inflows = nodes.select("node", lit(0.0).alias("inflow")).limit(0)

    def with_score(df: DataFrame) -> DataFrame:
        score = coalesce("inflow", lit(0.0)) + base_score
        return df.join(inflows, "node", "left").withColumn("score", score)

    for _ in range(iterations):
        inflow = F.sum(col("share") * col("score")) * damping
        next_inflows = (
            with_score(transitions)
            .groupBy(col("target").alias("node"))
            .agg(inflow.alias("inflow"))
        )
        inflows, total_inflow = materialize_with_metric(
            next_inflows, "inflows", F.sum("inflow")
        )
        base_score = (1 - total_inflow) / max(num_nodes, 1)
    return with_score(nodes).select("node", "score")

"""Connected components and PageRank on edge DataFrames."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.kernels import link_to_first_nodes
from airledger.sources.folders import materialize

_ITERATIONS_PER_PLAN = 10


def connected_components(edges: DataFrame, edges_per_batch: int = 500_000) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with a representative of its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each iteration assigns new
    pseudo-random ranks and merges every node into the lowest-ranked of itself and its neighbours.
    Each iteration removes a constant fraction of the nodes, even in long chains. The neighbour is
    chosen by aggregation, so high-degree nodes cause no skew. To reduce the number of iterations,
    all nodes connected within one batch of a task's edges are treated as neighbours.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    build_stars = partial(link_to_first_nodes, edges_per_batch=edges_per_batch)
    mappings = []
    while not mappings or not edges.isEmpty():
        ranks = (
            F.xxhash64(F.lit(len(mappings)), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        )
        star_edges = edges.select("a", "b", *ranks).mapInPandas(
            build_stars, f"a {node_type}, b {node_type}, rank_b bigint"
        )
        star_edges = materialize(star_edges, "stars")
        mapping = star_edges.groupBy(F.col("a").alias("node")).agg(
            F.min_by("b", "rank_b").alias("into")
        )
        mappings.append(materialize(mapping, "merges"))
        edges = materialize(_contract_edges(star_edges, mappings[-1]), "edges")

    labels = mappings.pop().withColumnRenamed("into", "component")
    for mapping in reversed(mappings):
        joined_df = mapping.join(
            labels.withColumnRenamed("node", "into"), "into", "left"
        )
        labels = joined_df.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return labels


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` with a fixed number of synchronous iterations.

    ``edges`` has one row per ``source`` and ``target`` with a ``weight``. Its targets define the
    node set, and a row with a null source only declares a node. Node IDs are non-negative integers.

    Dangling nodes (no outgoing edges) distribute their score across all nodes. A virtual node holds
    their total score, so each iteration is one join and aggregation with no collect to the driver.
    """
    edges = materialize(edges, "links")
    out_weights = edges.select(F.col("source").alias("node"), "weight").where(
        "node IS NOT NULL"
    )
    target_nodes = edges.select(F.col("target").alias("node"), F.lit(0).alias("weight"))
    nodes = (
        out_weights.union(target_nodes)
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"))
    )
    num_nodes, num_dangling = nodes.agg(
        F.count("*"), F.count_if(F.col("outflow") == 0)
    ).first()
    if not num_nodes:
        return nodes.select("node", F.lit(0.0).alias("score"))

    virtual_node = F.lit(-1).cast("bigint")
    edge_transitions = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        "source",
        "target",
        (F.col("weight") / F.col("outflow")).alias("share"),
        F.lit(0.0),
    )
    virtual_transitions = nodes.select(
        virtual_node, "node", F.lit(1 / num_nodes), F.lit((1 - damping) / num_nodes)
    )
    transitions = edge_transitions.union(virtual_transitions).toDF(
        "source", "node", "share", "restart"
    )
    # Contributions to a dangling node are also added to the virtual node.
    recipients = F.when(F.col("outflow") == 0, F.array("node", virtual_node)).otherwise(
        F.array("node")
    )
    transitions = transitions.join(nodes, "node").select(
        F.col("source").alias("node"),
        F.explode(recipients).alias("target"),
        "share",
        "restart",
    )
    transitions = materialize(transitions, "flows")

    initial_score = F.when(
        F.col("node") == virtual_node, num_dangling / num_nodes
    ).otherwise(1 / num_nodes)
    scores = transitions.select("node").distinct().withColumn("score", initial_score)
    updated_score = F.sum(
        damping * F.col("share") * F.col("score") + F.col("restart")
    ).alias("score")
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
        scores = (
            transitions.join(scores, "node")
            .groupBy(F.col("target").alias("node"))
            .agg(updated_score)
        )
    return scores.where(F.col("node") != virtual_node)


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their merged nodes, dropping self-loops and duplicate edges."""
    remapped_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return (
        remapped_edges.where(F.col("new_a") != F.col("new_b"))
        .select(*endpoints)
        .distinct()
    )

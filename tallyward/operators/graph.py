"""Graph algorithms implemented as iterative joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.relational import grand_total, join_groups
from tallyward.operators.skew import join_skewed
from tallyward.sources.workspace import materialize

EDGES_PER_SALT = 128


def label_components(
    nodes: DataFrame, key_col: str, edges: DataFrame, label_col: str, size_col: str
) -> DataFrame:
    """Label each node with the minimum ``key_col`` and the size of its connected component.

    ``edges`` has two columns of node keys. An isolated node forms a component of size one.
    """
    stars = _contract_to_stars(edges)
    sizes = stars.groupBy("parent").agg((F.count("*") + 1).alias("size"))
    leaves = join_skewed(stars, sizes, ["parent"], spread_by="node")
    members = sizes.select(F.col("parent").alias("node"), "parent", "size").unionByName(
        leaves
    )
    return (
        nodes.join(members.toDF(key_col, label_col, size_col), key_col, "left")
        .withColumn(label_col, F.coalesce(label_col, key_col))
        .fillna({size_col: 1})
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges until every ``node`` has one ``parent``, the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each iteration roughly halves path lengths and never adds edges.
    """
    endpoint_cols = edges.columns
    parent_edges = materialize(
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("parent"),
        )
        .filter(F.col("node") != F.col("parent"))
        .distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return join_skewed(
        edges, grandparents, ["parent"], "left", spread_by="node"
    ).select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        join_groups(edges, _min_parents(edges), ["node"])
        .select(child.alias("node"), F.col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "side", "id")
    return (
        endpoints.groupBy("id")
        .agg(
            (F.bool_or(F.col("side") == "node") & (F.count("*") > 1)).alias("unsettled")
        )
        .filter("unsettled")
        .isEmpty()
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run fixed-iteration weighted PageRank and return ``node, weight_in, weight_out, score``.

    ``edges`` has the columns source, target and weight. A row with a null source only declares
    its target as a node. Dangling nodes (no outgoing edges) distribute their score across all
    nodes, so the scores always sum to 1.
    """
    edges = materialize(edges.toDF("source", "target", "weight"))
    nodes = materialize(_degrees(edges))
    num_nodes = max(nodes.count(), 1)
    transitions = materialize(_transition_probabilities(edges, nodes))

    # Rank mass lost to damping or dangling nodes is redistributed uniformly.
    state = zero_state = nodes.select("node", "lanes", F.lit(0.0).alias("received"))
    score = F.lit(1 / num_nodes)
    for _ in range(iterations):
        salted_scores = state.filter(F.col("lanes") > 0).select(
            F.col("node").alias("source"),
            score.alias("score"),
            F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
        )
        contributions = transitions.join(salted_scores, ["source", "lane"]).select(
            "target", F.lit(0), damping * F.col("part") * F.col("score")
        )
        state = materialize(
            zero_state.union(contributions)
            .groupBy("node")
            .agg(F.max("lanes").alias("lanes"), F.sum("received").alias("received"))
        )
        score = F.col("received") + (1 - grand_total(state, "received")) / num_nodes
    return nodes.drop("lanes").join(state.select("node", score.alias("score")), "node")


def _transition_probabilities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability (``part``) from each ``source`` to each ``target``.

    Each source's edges are salted into buckets of about ``EDGES_PER_SALT`` to avoid hot join keys.
    """
    source_nodes = nodes.withColumnRenamed("node", "source")
    return join_skewed(edges, source_nodes, ["source"], spread_by="target").select(
        "source",
        F.pmod(F.hash("target"), "lanes").alias("lane"),
        "target",
        (F.col("weight") / F.col("weight_out")).alias("part"),
    )


def _degrees(edges: DataFrame) -> DataFrame:
    weight = F.when(F.isnotnull("source"), F.col("weight")).otherwise(0)
    endpoints = edges.withColumn("weight", weight).unpivot(
        "weight", ["source", "target"], "end", "node"
    )

    def sum_weights(endpoint: str) -> Column:
        return F.sum(F.when(F.col("end") == endpoint, F.col("weight")).otherwise(0))

    return (
        endpoints.filter(F.isnotnull("node"))
        .groupBy("node")
        .agg(
            sum_weights("target").alias("weight_in"),
            sum_weights("source").alias("weight_out"),
            F.ceil(F.count_if(F.col("end") == "source") / EDGES_PER_SALT).alias(
                "lanes"
            ),
        )
    )

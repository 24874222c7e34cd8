"""Graph algorithms over edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimworks.functions.columns import alias_columns
from claimworks.operators.rows import broadcast_if_small
from claimworks.operators.skew import skew_join
from claimworks.sources.storage import checkpoint, store, temporary_folder

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node in the undirected edges `(source, target)`.

    Each component is labelled with one of its node IDs. Each step merges every node into its
    minimum neighbour under a pseudorandom ordering. This shrinks any graph by a constant fraction,
    so even a path graph converges in a logarithmic number of steps on progressively less data
    (randomised contraction; Boegeholz, Brand and Todor, 2020).
    """
    # Materialize each step as a table so Spark has accurate size statistics. A checkpoint would
    # propagate the size estimate, which is cubed at every step.
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        merges = []
        edges = store(edges.select("source", "target"), temp_dir, "edges")
        while not merges or not edges.isEmpty():
            step = len(merges)
            merges.append(
                store(_find_min_neighbours(edges, step), temp_dir, f"merges-{step}")
            )
            edges = store(_contract_edges(edges, merges[-1]), temp_dir, f"edges-{step}")
        return checkpoint(_resolve_components(merges))


def _resolve_components(merges: list[DataFrame]) -> DataFrame:
    """Resolve each node's final component, iterating in reverse to join the smallest steps first."""
    components = merges[-1]
    for earlier_mapping in reversed(merges[:-1]):
        later_mapping = components.select(
            *alias_columns(component="node", merged_into="component")
        )
        components = skew_join(
            earlier_mapping, later_mapping, "component", "node", "left"
        ).select("node", F.coalesce("merged_into", "component").alias("component"))
    return components


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    Each ordering is used for two consecutive steps, which collapses a star graph of any size.
    """

    def rank(node: str):
        return F.col(node) if step < 2 else F.xxhash64(node, F.lit(step // 2))

    min_endpoint = F.when(rank("source") < rank("target"), F.col("source")).otherwise(
        F.col("target")
    )
    return (
        edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            min_endpoint.alias("first"),
        )
        .groupBy("node")
        .agg(F.min_by("first", rank("first")).alias("component"))
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the deduplicated edges between merged nodes, excluding self-loops."""
    source_mapped = skew_join(
        edges, merges.toDF("source", "one"), "source", row_key="target"
    )
    return (
        skew_join(
            source_mapped,
            merges.toDF("target", "other"),
            "target",
            "source",
            sample_from=edges,
        )
        .filter("one != other")
        .select(
            *alias_columns(
                source=F.least("one", "other"), target=F.greatest("one", "other")
            )
        )
        .distinct()
    )


def find_tree_roots(edges: DataFrame) -> DataFrame:
    """Return `(node, root, depth)` for each `(node, parent)`. A node must have at most one parent.

    Pointer jumping doubles the distance covered at each step, so the step count is logarithmic in
    the depth. If a step resolves no new roots, the remaining nodes lead into a cycle and get a
    null root.
    """
    with temporary_folder(edges.sparkSession, "roots") as temp_dir:
        initial_paths = edges.selectExpr(
            "node", "parent AS root", "1L AS depth", "false AS is_final"
        )
        paths, unresolved_counts = store(initial_paths, temp_dir, "start"), []
        while True:
            unresolved_counts.append(paths.filter("NOT is_final").count())
            if unresolved_counts[-1] in (0, *unresolved_counts[:-1]):
                root = F.when(F.col("is_final"), F.col("root")).alias("root")
                return checkpoint(paths.select("node", root, "depth"))
            ancestors = paths.toDF("root", "further", "more", "ends")
            extended_paths = skew_join(
                paths.filter("NOT is_final"), ancestors, "root", "node", "left"
            ).select(
                "node",
                F.coalesce("further", "root"),
                F.col("depth") + F.zeroifnull("more"),
                F.coalesce("ends", F.lit(True)),
            )
            paths = store(
                paths.filter("is_final").union(extended_paths),
                temp_dir,
                str(len(unresolved_counts)),
            )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return PageRank `(node, score)` for all `nodes` from the edges `(source, target, weight)`.

    Scores start uniform and sum to 1. Rank that is distributed uniformly, by teleportation or by
    dangling nodes, is held in a virtual node with a null ID. Each iteration then needs only one
    join and one aggregation, with no separate global sum.
    """
    node_count = max(nodes.count(), 1)
    virtual_node = nodes.sparkSession.range(0, 1, 1, 1).selectExpr(
        "CAST(NULL AS BIGINT) AS node"
    )
    transitions = broadcast_if_small(
        checkpoint(_build_transitions(nodes.union(virtual_node), edges, node_count))
    )

    ranks = virtual_node.withColumn("held", F.lit(1.0))
    teleport = F.when(F.isnull("target"), 1 - damping).otherwise(0.0)
    new_rank = damping * F.sum(F.col("held") * F.col("share")) + teleport
    join_condition = F.col("source").eqNullSafe(F.col("node"))
    for iteration in range(1, iterations + 1):
        ranks = (
            ranks.join(transitions, join_condition)
            .groupBy("target")
            .agg(new_rank)
            .toDF("node", "held")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            ranks = checkpoint(ranks)

    virtual_rank = ranks.filter("node IS NULL").agg(F.sum("held")).scalar()
    score = F.coalesce("held", F.lit(0.0)) + virtual_rank / node_count
    return nodes.join(ranks, "node", "left").select("node", score.alias("score"))


def _build_transitions(
    nodes_with_virtual: DataFrame, edges: DataFrame, node_count: int
) -> DataFrame:
    """Return transition probabilities `(source, target, share)`, including the virtual node's.

    Dangling nodes send all their rank to the virtual node. The virtual node represents a uniform
    distribution over all nodes, so its transition probabilities are the average of theirs.
    """
    normalized_weight = F.col("weight") / F.sum("weight").over(
        Window.partitionBy("source")
    )
    probability = F.when(F.isnull("source"), 0.0).otherwise(
        F.coalesce(normalized_weight, F.lit(1.0))
    )
    node_transitions = (
        nodes_with_virtual.toDF("source")
        .join(edges, "source", "left")
        .select("source", "target", probability.alias("share"))
    )
    virtual_transitions = node_transitions.groupBy("target").agg(
        (F.sum("share") / node_count).alias("share")
    )
    return node_transitions.unionByName(virtual_transitions, allowMissingColumns=True)

"""Iterative graph algorithms over edge lists.

Each step is a join and an aggregation; adjacency lists are never collected, so high-degree nodes
need no special handling. Intermediate results are staged, which truncates lineage and limits
recomputation after an executor loss to a few iterations.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    stack,
    struct,
    when,
    zeroifnull,
)

from footfall.operators.spreading import join_lookup
from footfall.sinks.scratch import release, stage, stage_with_metrics

ITERATIONS_PER_STAGE = 5

# Id of the virtual node that represents all nodes in PageRank.
_ALL_NODES = -1


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``component``: the smallest node it is connected to.

    ``links`` has two columns of nodes. Large-star and small-star steps (Kiveris et al., 2014)
    rewire the edges into one star per component, in a polylogarithmic number of iterations even
    if the component is a long chain. Sort-merge joins are hinted because edges and nodes are far
    smaller as Parquet than in memory, so Spark would underestimate and broadcast whole graphs.
    """
    endpoint_cols = links.columns
    rewired = links.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    rewired = rewired.filter(col("high") != col("low"))
    previous_staged = ()
    while True:
        edges = stage(rewired.distinct())
        release(*previous_staged)
        # The edges have converged to stars once every node with a smaller neighbour has degree 1.
        nodes, metrics = stage_with_metrics(
            edges.select(explode(array("high", "low")).alias("node"), "low")
            .groupBy("node")
            .agg(F.min("low").alias("component"), F.count("*").alias("degree")),
            tangled=count_if((col("component") < col("node")) & (col("degree") > 1)),
        )
        components = nodes.drop("degree")
        if not metrics["tangled"]:
            release(edges)
            return components
        min_neighbours = components.toDF("low", "next").hint("merge")
        large_star = join_lookup(edges, min_neighbours, ["low"]).select("high", "next")
        centres = (
            large_star.groupBy("high").agg(F.min("next").alias("low")).hint("merge")
        )
        leaf = when(col("next") == col("low"), col("high")).otherwise(col("next"))
        rewired = join_lookup(large_star, centres, ["high"]).select(
            leaf.alias("high"), "low"
        )
        previous_staged = (edges, nodes)


def pagerank(
    nodes: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over a fixed number of iterations.

    ``links`` has distinct rows of ``source``, ``target`` and ``weight``. Dangling nodes distribute
    their score uniformly over all nodes, so the scores always sum to 1.

    A score is the sum of incoming contributions plus a uniform term. That term is stored in a
    virtual node, so each iteration is one join and one sum, with no blocking global aggregate.
    Several iterations then fit into one query plan, which shuffles the edges only once.
    """
    # Numeric ids are cheaper to join and shuffle than names; staging keeps them stable.
    node_ids, totals = stage_with_metrics(
        nodes.withColumn("number", monotonically_increasing_id()), nodes=F.count("*")
    )
    if not totals["nodes"]:
        return node_ids.select("node", lit(0.0).alias("score"))
    transitions = _compute_transition_weights(node_ids, links, damping, totals["nodes"])
    ranks = nodes.sparkSession.range(_ALL_NODES, _ALL_NODES + 1, numPartitions=1)
    ranks = checkpoint = ranks.withColumn("held", lit(1 / totals["nodes"]))
    for remaining in reversed(range(iterations)):
        ranks = (
            join_lookup(transitions, ranks.toDF("source", "held"), ["source"])
            .groupBy("target")
            .agg(F.sum(col("held") * col("share")).alias("held"))
        )
        if remaining % ITERATIONS_PER_STAGE == 0:
            ranks = stage(ranks)
            release(checkpoint)
            checkpoint = ranks
    release(transitions)
    ranks = ranks.toDF("number", "held")
    uniform_term = ranks.filter(col("number") == _ALL_NODES).select("held").scalar()
    scores = node_ids.join(ranks, "number", "left")
    return scores.select("node", (zeroifnull("held") + uniform_term).alias("score"))


def detect_communities(links: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Assign each linked ``node`` to a ``community`` by greedy modularity optimisation.

    ``links`` has distinct rows of ``a``, ``b`` and ``weight``. In each iteration, all nodes move
    synchronously to the neighbouring community with the highest modularity gain, as in the first
    phase of the Louvain method (Blondel et al., 2008). The first two iterations only allow moves
    to a larger community, since neighbours would otherwise just swap labels. Stops when an
    iteration gains less than ``min_gain``, which is guaranteed because modularity is bounded, and
    returns the best assignment found.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    both_directions = stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    edges, totals = stage_with_metrics(
        links.select(both_directions, col("weight").cast("double")),
        weight=F.sum("weight"),
    )
    strengths = edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    assignment = best_assignment = stage(strengths.withColumn("community", col("node")))
    best_modularity = -1.0
    for iteration in count() if totals["weight"] else ():
        node_communities = stage(_with_community_strength(assignment))
        next_assignment, metrics = stage_with_metrics(
            _reassign_communities(
                edges, node_communities, totals["weight"], only_to_larger=iteration < 2
            ),
            modularity=F.sum("modularity_before"),
        )
        release(node_communities)
        gain = metrics["modularity"] - best_modularity
        if gain > 0:
            if best_assignment is not assignment:
                release(best_assignment)
            best_assignment = assignment
            best_modularity = metrics["modularity"]
        if gain < min_gain:
            release(next_assignment, edges)
            break
        assignment = next_assignment
    return best_assignment.select("node", "community")


def _compute_transition_weights(
    node_ids: DataFrame, links: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Compute the ``share`` of its score that each ``source`` id contributes to a ``target``."""
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    sources = node_ids.toDF("source", "source_no").join(out_weights, "source", "left")
    encoded_edges = join_lookup(links, node_ids.toDF("target", "target_no"), ["target"])
    edge_transitions = join_lookup(encoded_edges, sources, ["source"]).select(
        "source_no", "target_no", damping * col("weight") / col("outgoing")
    )
    teleport_probability = when(isnull("outgoing"), 1).otherwise(1 - damping)
    to_virtual_node = sources.select(
        "source_no", lit(_ALL_NODES), teleport_probability / node_count
    )
    transitions = stage(
        edge_transitions.union(to_virtual_node).toDF("source", "target", "share")
    )
    # Every node's score includes the uniform term, so it propagates along all edges at once.
    from_virtual_node = transitions.groupBy(lit(_ALL_NODES).cast("long"), "target").agg(
        F.sum("share")
    )
    return stage(transitions.union(from_virtual_node))


def _with_community_strength(assignment: DataFrame) -> DataFrame:
    """Add a ``home`` struct with each node's community and that community's total strength."""
    volumes = assignment.groupBy("community").agg(F.sum("strength").alias("volume"))
    return join_lookup(assignment, volumes, ["community"]).select(
        "node", "strength", struct("volume", "community").alias("home")
    )


def _reassign_communities(
    edges: DataFrame,
    node_communities: DataFrame,
    total_weight: float,
    only_to_larger: bool,
) -> DataFrame:
    """Return the next assignment, with each node's contribution to the current modularity."""
    current = node_communities.select("node", col("home").alias("option"))
    candidates = (
        join_lookup(edges, current.toDF("neighbour", "option"), ["neighbour"])
        .unionByName(current.withColumn("weight", lit(0.0)), allowMissingColumns=True)
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    candidates = join_lookup(candidates, node_communities, ["node"])
    if only_to_larger:
        candidates = candidates.filter(col("option") >= col("home"))
    strength = col("strength")
    is_current = col("option") == col("home")
    excess_weight = col("weight") - strength * col("option.volume") / total_weight
    gain = excess_weight + when(
        is_current, strength * strength / total_weight
    ).otherwise(0)
    return candidates.groupBy("node", "strength").agg(
        F.max(struct(gain, is_current, "option.community"))["community"].alias(
            "community"
        ),
        F.sum(when(is_current, excess_weight / total_weight)).alias(
            "modularity_before"
        ),
    )

"""Product recommendations based on communities in the product transition graph.

Scoring every neighbour of every product a user has seen would fan out to users times neighbours
for each popular product. Within a community all users rank products in the same order, so the
exact top N for a user can be found by scanning the top of a few ranked lists.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    log1p,
    zeroifnull,
)

from footfall.functions.rules import is_known_user
from footfall.functions.values import is_nonempty
from footfall.models.holdout import split_holdout
from footfall.operators.graphs import detect_communities
from footfall.operators.products import product_moves
from footfall.operators.ranking import top_per_group, with_preceding_sums
from footfall.operators.spreading import join_lookup, repeat_rows
from footfall.sinks.scratch import stage, stage_with_metrics

# Baseline interest of every user in the whole catalogue; weights the global popularity term.
GENERAL_INTEREST = 1.0
# Target number of (user, product) pairs scored per task.
CANDIDATES_PER_TASK = 400_000


def recommend_products(
    events: DataFrame, week_start: date | None = None, count: int = 10
) -> DataFrame:
    """Recommend ``count`` products per user, excluding those they saw before the test week.

    Products are grouped by community detection on transitions weighted by frequency. A product's
    score is the user's interest in its group times its share of that group's audience, plus its
    share of the total audience. Users get fewer than ``count`` only if too few unseen products exist.
    """
    columns = ["user_id", "session_id", "product_id", "event_timestamp", "event_date"]
    history = split_holdout(
        events.select(*columns), week_start, is_known_user() & is_nonempty("product_id")
    ).past
    interactions = stage(
        history.groupBy("user_id", "product_id").agg(
            log1p(F.count("*")).alias("interest")
        )
    )
    catalogue, totals = stage_with_metrics(
        _build_catalogue(history, interactions), users=F.sum("users")
    )
    # Over-fetch by the number of seen products so that ``count`` remain after excluding them.
    depth = least(col("met") + count, "group_size")
    group_affinities, group_metrics = stage_with_metrics(
        join_lookup(interactions, catalogue, ["product_id"])
        .groupBy("user_id", "group", "group_users", "group_start", "group_size")
        .agg(F.sum("interest").alias("interest"), F.count("*").alias("met")),
        candidates=F.sum(depth + col("met")),
    )
    group_candidates = repeat_rows(group_affinities, depth).select(
        "user_id",
        (col("group_start") + col("copy_no") - 1).alias("group_place"),
        (col("interest") / col("group_users")).alias("pull"),
    )
    users, global_metrics = stage_with_metrics(
        group_affinities.groupBy("user_id").agg((F.sum("met") + count).alias("depth")),
        candidates=F.sum("depth"),
    )
    global_candidates = repeat_rows(users, col("depth")).withColumn(
        "place", col("copy_no") - 1
    )
    affinity = zeroifnull(F.max("pull")) + GENERAL_INTEREST / (totals["users"] or 1)
    # Candidates far outnumber the rows they are exploded from, so size the partitions by candidate
    # count and repartition before aggregating. Each (user, product) pair has at most three rows.
    num_candidates = (group_metrics["candidates"] or 0) + (
        global_metrics["candidates"] or 0
    )
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(num_candidates / CANDIDATES_PER_TASK))
    scores = (
        join_lookup(group_candidates, catalogue, ["group_place"])
        .unionByName(
            join_lookup(global_candidates, catalogue, ["place"]),
            allowMissingColumns=True,
        )
        .unionByName(interactions, allowMissingColumns=True)
        .repartition(num_partitions, "user_id", "product_id")
        .groupBy("user_id", "product_id")
        .agg(
            (F.max("users") * affinity).alias("score"), F.count("interest").alias("met")
        )
        .filter(col("met") == 0)
    )
    recommendations = top_per_group(
        scores, ["user_id"], [desc("score"), "product_id"], count
    )
    return recommendations.select("user_id", "rank", "product_id", "score")


def _build_catalogue(events: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each product with its ``users`` count, its ``group`` and that group's statistics.

    ``place`` is the global popularity rank. ``group_place`` is the position when sorted by group
    and then popularity, with each group beginning at ``group_start``. Both are zero-based.
    """
    edge_columns = least("source", "target").alias("a"), greatest(
        "source", "target"
    ).alias("b")
    transitions = product_moves(events).dropna(subset="source")
    communities = detect_communities(
        transitions.groupBy(*edge_columns).agg(F.sum("weight").alias("weight"))
    )
    user_counts = interactions.groupBy("product_id").agg(F.count("*").alias("users"))
    products = user_counts.join(
        communities.toDF("product_id", "group"), "product_id", "left"
    )
    products = stage(products.withColumn("group", coalesce("group", "product_id")))
    popularity_order = [desc("users"), "product_id"]
    products = with_preceding_sums(products, popularity_order, place=lit(1))
    products = stage(
        with_preceding_sums(products, ["group", *popularity_order], group_place=lit(1))
    )
    group_stats = products.groupBy("group").agg(
        F.sum("users").alias("group_users"),
        F.min("group_place").alias("group_start"),
        F.count("*").alias("group_size"),
    )
    return join_lookup(products, group_stats, ["group"])

"""Product analytics: sales, pricing and product relationships based on shared sessions."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    floor,
    get,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from footfall.functions.rules import is_action
from footfall.functions.times import event_second, from_epoch_second
from footfall.functions.values import is_finite, round_to_cents, is_nonempty, sum_where
from footfall.operators import cooccurrence, graphs
from footfall.operators.ranking import top_per_group, with_preceding_sums
from footfall.operators.sessions import session_events
from footfall.operators.spreading import join_lookup
from footfall.operators.timelines import hourly_slice, with_previous
from footfall.sinks.scratch import stage, stage_with_metrics

MIN_SHARED_SESSIONS = 3

# Discount percentages are rounded to the nearest multiple of this value.
DISCOUNT_STEP = 5


def top_products_by_region(events: DataFrame, count: int = 10) -> DataFrame:
    """Return each region's most purchased products, with their views, carts and revenue."""
    product_stats = (
        events.filter(
            is_nonempty("product_id") & is_action("view", "add_to_cart", "purchase")
        )
        .groupBy("region", "product_id")
        .agg(
            count_if(is_action("view")).alias("views"),
            count_if(is_action("add_to_cart")).alias("carts"),
            count_if(is_action("purchase")).alias("purchases"),
            sum_where(is_action("purchase"), "price").alias("purchase_revenue"),
        )
        .filter(col("purchases") > 0)
    )
    top_products = top_per_group(
        product_stats, ["region"], [desc("purchases"), "product_id"], count
    )
    return top_products.withColumn("rank", col("rank").cast("long"))


def revenue_concentration(events: DataFrame) -> DataFrame:
    """Rank all purchased products by exact revenue, with their cumulative share of the total."""
    revenues, totals = stage_with_metrics(
        events.filter(
            is_action("purchase") & is_nonempty("product_id") & is_finite("price")
        )
        .groupBy("product_id")
        .agg(F.sum(round_to_cents("price")).alias("revenue")),
        revenue=F.sum("revenue"),
    )
    ranked = with_preceding_sums(
        revenues, [desc("revenue"), "product_id"], ahead=lit(1), earned=col("revenue")
    )
    cumulative_revenue = (col("earned") + col("revenue")).cast("double")
    return ranked.select(
        "product_id",
        col("revenue").cast("double"),
        (col("ahead") + 1).alias("rank"),
        try_divide(cumulative_revenue, lit(float(totals["revenue"] or 0))).alias(
            "cumulative_share"
        ),
    )


def viewed_together(
    events: DataFrame, min_sessions: int = MIN_SHARED_SESSIONS
) -> DataFrame:
    """Return product pairs co-viewed in ``min_sessions`` or more sessions, with lift and Jaccard."""
    views = _session_products(events, "view")
    total_sessions = views.agg(count_distinct("group")).scalar()
    session_counts = views.groupBy("item").count()
    pairs = cooccurrence.frequent_pairs(views, min_sessions)
    for side in "ab":
        pairs = join_lookup(pairs, session_counts.toDF(side, f"reach_{side}"), [side])
    pair_count, count_a, count_b = (
        col(name).cast("double") for name in ("together", "reach_a", "reach_b")
    )
    return pairs.select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        "together",
        (pair_count * total_sessions / (count_a * count_b)).alias("lift"),
        (pair_count / (count_a + count_b - pair_count)).alias("jaccard"),
    )


def frequent_baskets(events: DataFrame, support_denominator: int = 5000) -> DataFrame:
    """Find frequent itemsets of products added to the cart or purchased in the same session.

    An itemset must occur in at least two baskets, with support ``1 / support_denominator`` or more.
    """
    basket_items = _session_products(events, "add_to_cart", "purchase")
    basket_count = basket_items.select("group").distinct().count()
    itemsets = cooccurrence.find_frequent_itemsets(
        basket_items, max(2, math.ceil(basket_count / support_denominator))
    )
    return itemsets.select(
        col("items").alias("products"),
        size("items").alias("set_size"),
        col("groups").alias("baskets"),
        try_divide("groups", lit(basket_count)).alias("support"),
    )


def derive_association_rules(itemsets: DataFrame) -> DataFrame:
    """Derive ``products`` -> ``suggestion`` association rules from :func:`frequent_baskets`.

    ``confidence`` is the fraction of baskets with those products that also contain the suggestion,
    and ``lift`` is that confidence divided by the suggestion's support.
    """
    rules = (
        itemsets.filter(col("set_size") > 1)
        .select("products", explode("products").alias("suggestion"), "baskets")
        .withColumn("products", array_remove("products", col("suggestion")))
    )
    antecedents = itemsets.select("products", col("baskets").alias("chances"))
    consequents = itemsets.filter(col("set_size") == 1).select(
        get("products", 0).alias("suggestion"), "support"
    )
    confidence = col("baskets") / col("chances")
    return join_lookup(
        join_lookup(rules, antecedents, ["products"]), consequents, ["suggestion"]
    ).select(
        "products",
        "suggestion",
        "baskets",
        confidence.alias("confidence"),
        (confidence / col("support")).alias("lift"),
    )


def price_history(events: DataFrame) -> DataFrame:
    """Build each product's price validity periods (SCD type 2), treating zero as a missing price.

    An hour's price is its mode, with ties going to the highest. It is confirmed if several events
    have it or it matches the product's previous or next hour, so an outlier starts no period.
    Leading hours are backfilled with the first confirmed price, or the first hour's if there is
    none. Events priced differently from their hour's period count as its ``deviating_events``.

    Windows process one row per product and hour, regardless of event volume.
    """
    priced_events = events.filter(
        is_nonempty("product_id") & _has_positive_price()
    ).select("*", event_second())
    price_counts = stage(
        priced_events.groupBy("product_id", hourly_slice().alias("hour"), "price").agg(
            F.count("*").alias("events"), F.min("second").alias("since")
        )
    )
    hourly_prices = price_counts.groupBy("product_id", "hour").agg(
        F.max(struct("events", "price")).alias("top"),
        F.sum("events").alias("all_events"),
    )
    hour_window = Window.partitionBy("product_id").orderBy("hour")
    modal_price = col("top.price")
    unbounded_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matches_adjacent = modal_price.isin(
        lag(modal_price).over(hour_window), lead(modal_price).over(hour_window)
    )
    effective_price = coalesce(
        last("confirmed", ignorenulls=True).over(hour_window),
        first("confirmed", ignorenulls=True).over(unbounded_window),
        first(modal_price).over(hour_window),
    )
    hourly_periods = (
        hourly_prices.withColumn(
            "confirmed", when((col("top.events") > 1) | matches_adjacent, modal_price)
        )
        .withColumn("price", effective_price)
        .withColumn("changed", ~col("price").eqNullSafe(lag("price").over(hour_window)))
        .withColumn("period_no", count_if("changed").over(hour_window))
    )
    with_counts = hourly_periods.join(
        price_counts, ["product_id", "hour", "price"], "left"
    )
    valid_from = from_epoch_second(F.min("since"))
    period_window = Window.partitionBy("product_id").orderBy("period_no")
    return with_counts.groupBy("product_id", "period_no", "price").agg(
        valid_from.alias("valid_from"),
        lead(valid_from).over(period_window).alias("valid_to"),
        F.sum("events").alias("event_count"),
        (F.sum("all_events") - F.sum("events")).alias("deviating_events"),
    )


def session_product_views(events: DataFrame) -> DataFrame:
    """Return each session's viewed products with their minimum ``price`` and a ``carted`` flag."""
    view_price = when(is_action("view") & _has_positive_price(), col("price"))
    return (
        session_events(events)
        .filter(is_nonempty("product_id") & is_action("view", "add_to_cart"))
        .groupBy("session_id", "product_id")
        .agg(
            F.min(view_price).alias("price"),
            bool_or(is_action("add_to_cart")).alias("carted"),
        )
        .filter(isnotnull("price"))
    )


def discount_effects(events: DataFrame) -> DataFrame:
    """Compute the add-to-cart lift for each discount bucket.

    A product's regular price is its most frequently offered price. Discounted offers are compared
    with the ``expected_carts`` of the same products at their regular prices, which controls for
    selection bias in which products the shop puts on sale.
    """
    by_price = stage(
        session_product_views(events)
        .groupBy("product_id", "price")
        .agg(F.count("*").alias("offers"), count_if("carted").alias("carts"))
    )
    regular_offer = F.max(struct("offers", "price", "carts")).alias("regular")
    percent_off = 100 * (1 - col("price") / col("regular.price"))
    discount_bucket = floor(percent_off / DISCOUNT_STEP + 0.5) * DISCOUNT_STEP
    expected_carts = col("offers") * (col("regular.carts") / col("regular.offers"))
    return (
        join_lookup(
            by_price, by_price.groupBy("product_id").agg(regular_offer), ["product_id"]
        )
        .filter(col("price") < col("regular.price"))
        .groupBy(discount_bucket.cast("int").alias("discount_percent"))
        .agg(
            F.sum("offers").alias("offers"),
            F.sum("carts").alias("carts"),
            F.sum(expected_carts).alias("expected_carts"),
        )
        .withColumn("lift", try_divide("carts", "expected_carts"))
    )


def product_moves(events: DataFrame) -> DataFrame:
    """Count in-session transitions from a ``source`` product to a different ``target``.

    The count is returned as ``weight``. A session's first product has a null source.
    """
    product_events = session_events(events.filter(is_nonempty("product_id")))
    return (
        with_previous(product_events, "session_id", "product_id")
        .withColumns(
            {"source": col("previous.product_id"), "target": col("product_id")}
        )
        .filter(~col("source").eqNullSafe(col("target")))
        .groupBy("source", "target")
        .agg(F.sum("times").alias("weight"))
    )


def product_pagerank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each product's PageRank in the graph of product-to-product transitions."""
    transitions = stage(product_moves(events))
    nodes = transitions.select(col("target").alias("node")).distinct()
    scores = graphs.pagerank(nodes, transitions.filter(isnotnull("source")), iterations)
    return scores.toDF("product_id", "score")


def product_communities(
    events: DataFrame, min_sessions: int = MIN_SHARED_SESSIONS
) -> DataFrame:
    """Detect communities of co-viewed products, each labelled with its smallest product id."""
    links = cooccurrence.frequent_pairs(_session_products(events, "view"), min_sessions)
    members = graphs.detect_communities(links.withColumnRenamed("together", "weight"))
    communities = members.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    return join_lookup(members, communities, ["community"]).select(
        col("node").alias("product_id"), "community_id", "community_size"
    )


def _session_products(events: DataFrame, *actions: str) -> DataFrame:
    """Stage the distinct session (``group``) and product (``item``) pairs for ``actions``."""
    matching_events = session_events(events).filter(
        is_action(*actions) & is_nonempty("product_id")
    )
    return stage(
        matching_events.select("session_id", "product_id")
        .distinct()
        .toDF("group", "item")
    )


def _has_positive_price() -> Column:
    return is_finite("price") & (col("price") > 0)

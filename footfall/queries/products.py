"""Product sales, pricing and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import products
from footfall.queries.inputs import load_history_events
from footfall.queries.sql import EVENTS


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most purchased products per region, with views, cart adds and revenue."""
    return products.top_products_by_region(load_history_events(spark, data_dir))


TOP_PRODUCTS_BY_REGION_SQL = f"""
WITH {EVENTS}
SELECT region, product_id, count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'add_to_cart') AS carts,
       count(*) FILTER (action = 'purchase') AS purchases,
       sum(price) FILTER (action = 'purchase') AS purchase_revenue,
       row_number() OVER (PARTITION BY region ORDER BY purchases DESC, product_id) AS "rank"
FROM events WHERE product_id <> '' GROUP BY region, product_id HAVING purchases > 0
QUALIFY "rank" <= 10
"""


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and compute their cumulative share (Pareto analysis)."""
    return products.revenue_concentration(load_history_events(spark, data_dir))


PRODUCT_REVENUE_CONCENTRATION_SQL = f"""
WITH {EVENTS},
earnings AS (SELECT product_id, sum(price::VARCHAR::DECIMAL(38, 2)) AS money FROM events
             WHERE action = 'purchase' AND product_id <> '' AND isfinite(price) GROUP BY product_id)
SELECT product_id, money::DOUBLE AS revenue, row_number() OVER best_first AS "rank",
       (sum(money) OVER best_first)::DOUBLE / nullif(sum(money) OVER (), 0) AS cumulative_share
FROM earnings WINDOW best_first AS (ORDER BY money DESC, product_id)
"""


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs co-viewed in at least three sessions, with lift and Jaccard similarity."""
    return products.viewed_together(load_history_events(spark, data_dir))


PRODUCTS_VIEWED_TOGETHER_SQL = f"""
WITH {EVENTS},
seen AS (SELECT session_id, product_id, count(*) OVER (PARTITION BY product_id) AS reach
         FROM session_events WHERE action = 'view' AND product_id <> ''
         GROUP BY session_id, product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       count(*) * (SELECT count(DISTINCT session_id) FROM seen) / (a.reach * b.reach) AS lift,
       count(*) / (a.reach + b.reach - count(*)) AS jaccard
FROM seen a JOIN seen b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.reach, b.reach HAVING count(*) >= 3
"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of any size from each session's cart adds and purchases."""
    return products.frequent_baskets(load_history_events(spark, data_dir))


FREQUENT_BASKETS_SQL = f"""
WITH RECURSIVE {EVENTS},
contents AS (SELECT DISTINCT session_id, product_id FROM session_events
             WHERE action IN ('add_to_cart', 'purchase') AND product_id <> ''),
total AS (SELECT count(DISTINCT session_id) AS n FROM contents),
subsets(session_id, products) AS (
    SELECT session_id, [product_id] FROM contents
    UNION ALL
    SELECT session_id, list_append(products, product_id)
    FROM subsets JOIN contents USING (session_id) WHERE product_id > products[-1])
SELECT products, len(products)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT n FROM total) AS support
FROM subsets GROUP BY products HAVING count(*) >= greatest(2, (SELECT ceil(n / 5000) FROM total))
"""


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive association rules from frequent itemsets for checkout recommendations."""
    return products.derive_association_rules(frequent_baskets(spark, data_dir))


BASKET_RULES_SQL = f"""
WITH sets AS MATERIALIZED ({FREQUENT_BASKETS_SQL}),
rules AS (SELECT *, unnest(products) AS suggestion FROM sets)
SELECT premise.products, suggestion, rules.baskets, rules.baskets / premise.baskets AS confidence,
       confidence / alone.support AS lift
FROM rules
JOIN sets premise ON premise.products = [p FOR p IN rules.products IF p <> suggestion]
JOIN sets alone ON alone.products = [suggestion]
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history with validity intervals to identify discount periods."""
    return products.price_history(load_history_events(spark, data_dir))


_BY_HOUR = "OVER (PARTITION BY product_id ORDER BY hour)"

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH {EVENTS},
shown AS (SELECT product_id, date_trunc('hour', event_timestamp) AS hour, price AS shown,
                 count(*) AS n, min(event_timestamp) AS since
          FROM events WHERE product_id <> '' AND price > 0 AND isfinite(price) GROUP BY ALL),
tops AS (SELECT * FROM shown
         QUALIFY rank() OVER (PARTITION BY product_id, hour ORDER BY n DESC, shown DESC) = 1),
checked AS (SELECT *, if(n > 1 OR shown IN (lag(shown) {_BY_HOUR}, lead(shown) {_BY_HOUR}),
                         shown, NULL) AS confirmed FROM tops),
settled AS (SELECT product_id, hour,
                   coalesce(arg_max(confirmed, hour) {_BY_HOUR},
                            arg_min(confirmed, hour) OVER (PARTITION BY product_id),
                            first(shown) {_BY_HOUR}) AS price FROM checked),
numbered AS (SELECT *, count(*) FILTER (changed) {_BY_HOUR} AS period_no
             FROM (SELECT *, price IS DISTINCT FROM lag(price) {_BY_HOUR} AS changed FROM settled))
SELECT product_id, period_no, price, min(since) FILTER (shown = price) AS valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY period_no) AS valid_to,
       sum(if(shown = price, n, 0))::BIGINT AS event_count,
       sum(if(shown = price, 0, n))::BIGINT AS deviating_events
FROM shown JOIN numbered USING (product_id, hour) GROUP BY product_id, period_no, price
"""


def discount_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure add-to-cart lift at each discount level relative to the regular price."""
    return products.discount_effects(load_history_events(spark, data_dir))


DISCOUNT_EFFECTS_SQL = f"""
WITH {EVENTS},
offered AS (SELECT product_id, count(*) FILTER (action = 'add_to_cart') > 0 AS carted,
                   min(price) FILTER (action = 'view' AND price > 0 AND isfinite(price)) AS shown
            FROM session_events WHERE product_id <> ''
            GROUP BY session_id, product_id HAVING shown IS NOT NULL),
regular AS (SELECT product_id, shown AS usual, avg(carted::INT) AS rate
            FROM offered GROUP BY product_id, shown
            QUALIFY rank() OVER (PARTITION BY product_id ORDER BY count(*) DESC, shown DESC) = 1)
SELECT (floor(100 * (1 - shown / usual) / 5 + 0.5) * 5)::INT AS discount_percent,
       count(*) AS offers, count(*) FILTER (carted) AS carts, sum(rate) AS expected_carts,
       carts / nullif(expected_carts, 0) AS lift
FROM offered JOIN regular USING (product_id) WHERE shown < usual GROUP BY discount_percent
"""


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the product-to-product navigation graph."""
    return products.product_pagerank(load_history_events(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-viewed products as a proxy for categories, which events lack."""
    return products.product_communities(load_history_events(spark, data_dir))

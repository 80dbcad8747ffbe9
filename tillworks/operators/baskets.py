"""Market basket analysis: product association rules and per-customer recommendations.

Both results are exact for baskets and purchase histories of any size. Pruning only skips work that cannot affect
them, such as generating every pair in a bulk order or joining all of a bestseller's companions to all its buyers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import join_dimension
from tillworks.operators.numbering import rank_within_group
from tillworks.operators.orders import get_customer_orders
from tillworks.schema import CUSTOMER_UNIQUE_ID
from tillworks.session import run_concurrently, get_shuffle_partitions
from tillworks.sources.scratch import materialize

# Large baskets are split into slices of about this many products to spread pair generation across tasks.
_SLICE_PRODUCTS = 256

# A product's companions are joined in tiers by rank. This is the size of the first; each later tier doubles it.
_FIRST_TIER_SIZE = 8


def build_basket_lines(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return distinct (``order_id``, customer, ``product_id``) rows for sales of known products to known customers."""
    known_items = join_dimension(
        items.select("order_id", "product_id"),
        products.select("product_id"),
        "product_id",
        "left_semi",
    )
    customer_orders = get_customer_orders(orders, customers).select(
        "order_id", CUSTOMER_UNIQUE_ID
    )
    return materialize(
        join_dimension(
            known_items, customer_orders, "order_id", keys_from=items
        ).distinct()
    )


def _with_group_size(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add the row count per ``key`` to materialized ``rows``. A window would send a skewed group to one task."""
    return join_dimension(rows, rows.groupBy(key).agg(F.count("*").alias(name)), key)


def _find_frequent_products(lines: DataFrame, min_orders: int) -> DataFrame:
    """Return products in at least ``min_orders`` baskets, with their count and ``min_orders - 1`` largest baskets."""
    counts = (
        lines.groupBy("product_id")
        .agg(F.count("*").alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )
    # Spark also applies a row_number limit before the shuffle, so a bestseller does not overload one task.
    rank = F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.desc("basket"))
    )
    largest = lines.withColumn("place", rank).filter(F.col("place") < min_orders)
    largest = largest.groupBy("product_id").agg(
        F.sort_array(F.collect_list("basket")).alias("largest")
    )
    return counts.join(largest, "product_id", "left")


def _count_pairs(lines: DataFrame) -> DataFrame:
    """Count co-occurrences (``met``) of each ``product_id < companion_id`` pair in the materialized ``lines``."""
    num_slices = F.ceil(F.col("size") / _SLICE_PRODUCTS)
    multi_item_lines = _with_group_size(lines, "order_id", "size").filter(
        F.col("size") > 1
    )
    salted = multi_item_lines.select(
        "order_id",
        F.pmod(F.xxhash64("product_id"), num_slices).alias("slice"),
        "product_id",
    )
    all_slices = F.explode(F.sequence(F.lit(0).cast("bigint"), num_slices - 1)).alias(
        "slice"
    )
    replicated = multi_item_lines.select(
        "order_id", all_slices, F.col("product_id").alias("companion_id")
    )
    # Pin the partition count: Spark would size partitions by their input, a poor predictor of this join's output.
    join_keys = ["order_id", "slice"]
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    pairs = replicated.repartition(num_partitions, *join_keys).join(
        salted.repartition(num_partitions, *join_keys), join_keys
    )
    ordered_pairs = pairs.filter(F.col("product_id") < F.col("companion_id"))
    return ordered_pairs.groupBy("product_id", "companion_id").agg(
        F.count("*").alias("met")
    )


def _find_frequent_pairs(lines: DataFrame, min_orders: int) -> DataFrame:
    """Return one row per product pair in at least ``min_orders`` baskets, with pair and per-product basket counts.

    Uses prefix filtering. Each product's ``min_orders - 1`` largest baskets are excluded from candidate generation;
    a frequent pair still co-occurs in its smallest shared basket. Any baskets missing from the pair's count are
    among those excluded for the product with the lower cutoff, and are looked up individually.
    """
    basket = F.struct("size", "order_id").alias("basket")
    sized_lines = materialize(
        _with_group_size(lines, "order_id", "size").select("product_id", basket)
    )
    products = materialize(_find_frequent_products(sized_lines, min_orders))
    prefix_lines = join_dimension(
        sized_lines.filter("basket.size > 1"), products, "product_id"
    ).filter(F.isnull("largest") | (F.col("basket") < F.col("largest")[0]))
    candidates = materialize(
        _count_pairs(materialize(prefix_lines.select("basket.order_id", "product_id")))
    )

    pairs = candidates
    for side in ("product", "companion"):
        product_stats = products.toDF(f"{side}_id", f"{side}_orders", f"{side}_largest")
        pairs = join_dimension(pairs, product_stats, f"{side}_id", keys_from=candidates)
    has_lower_cutoff = F.col("product_largest")[0] <= F.col("companion_largest")[0]
    excluded = F.when(has_lower_cutoff, F.col("product_largest")).otherwise(
        F.col("companion_largest")
    )
    probe_product = F.when(has_lower_cutoff, F.col("companion_id")).otherwise(
        F.col("product_id")
    )
    pair_columns = [
        "product_id",
        "companion_id",
        "product_orders",
        "companion_orders",
        "met",
    ]
    probes = pairs.select(
        *pair_columns,
        probe_product.alias("sought"),
        F.explode_outer(excluded["order_id"]).alias("order_id"),
    )

    def build_line_key(product_column: str) -> Column:
        return F.concat_ws(":", F.length("order_id"), "order_id", product_column).alias(
            "line"
        )

    existing_lines = lines.select(
        build_line_key("product_id"), F.lit(True).alias("held")
    )
    probe_results = join_dimension(
        materialize(probes.select(*pair_columns, build_line_key("sought"))),
        existing_lines,
        "line",
        "left",
    )
    pair_counts = probe_results.groupBy(*pair_columns).agg(
        (F.col("met") + F.count("held")).alias("pair_orders")
    )
    return pair_counts.filter(F.col("pair_orders") >= min_orders).drop("met")


def mine_association_rules(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return rules in both directions for each product pair that shares at least ``min_orders`` baskets.

    ``lines`` comes from ``build_basket_lines``. ``confidence`` is the fraction of the product's baskets that also
    contain the companion, and ``lift`` is the confidence divided by the companion's share of all baskets.
    """
    if min_orders < 1:
        raise ValueError("a pair must share at least one basket")
    lines = lines.select("order_id", "product_id")
    pairs, num_baskets = run_concurrently(
        lines.sparkSession,
        lambda: _find_frequent_pairs(lines, min_orders),
        lines.select("order_id").distinct().count,
    )

    def build_rule(antecedent: str, consequent: str) -> Column:
        return F.struct(
            F.col(f"{antecedent}_id").alias("product_id"),
            F.col(f"{consequent}_id").alias("companion_id"),
            "pair_orders",
            F.col(f"{antecedent}_orders").alias("product_orders"),
            F.col(f"{consequent}_orders").alias("companion_orders"),
        )

    rules = pairs.select(
        F.inline(
            F.array(
                build_rule("product", "companion"), build_rule("companion", "product")
            )
        )
    )
    pair_orders = F.col("pair_orders").cast("double")
    product_orders = F.col("product_orders").cast("double")
    return rules.withColumns(
        {
            "confidence": pair_orders / product_orders,
            "lift": pair_orders
            * num_baskets
            / (product_orders * F.col("companion_orders")),
        }
    )


def _rank_to_tier(place: Column) -> Column:
    """Map a companion's rank to its 1-based tier: the bit length of ``ceil(place / _FIRST_TIER_SIZE)``."""
    return F.length(F.bin(F.ceil(place / _FIRST_TIER_SIZE)))


def recommend_top_n(
    lines: DataFrame, association_rules: DataFrame, n: int = 5
) -> DataFrame:
    """Recommend each customer's top ``n`` unpurchased products, using rules from ``mine_association_rules``.

    ``score`` is the highest confidence from any purchased product, and ``because_of`` is that product. All ties
    are broken by lowest id. A customer with k products can own at most k - 1 companions of each, so only the top
    ``n + k - 1`` are considered: any later companion is outranked by ``n`` others.
    """
    if n < 1:
        raise ValueError("ask for at least one recommendation")
    rules = materialize(
        association_rules.select("product_id", "companion_id", "confidence")
    )
    ranked_rules, purchases = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            rank_within_group(
                rules, "product_id", [F.desc("confidence"), "companion_id"], "place"
            )
        ),
        lambda: materialize(lines.select(CUSTOMER_UNIQUE_ID, "product_id").distinct()),
    )

    def build_tier_key(tier: Column) -> Column:
        return F.concat_ws(":", tier, "product_id").alias("shelf")

    rank_limits = _with_group_size(purchases, CUSTOMER_UNIQUE_ID, "owns").withColumn(
        "reach", F.col("owns") + n - 1
    )
    probes = rank_limits.withColumn(
        "tier", F.explode(F.sequence(F.lit(1), _rank_to_tier(F.col("reach"))))
    )
    probes = probes.select(
        CUSTOMER_UNIQUE_ID,
        "reach",
        F.col("product_id").alias("because_of"),
        build_tier_key(F.col("tier")),
    )
    tiered_rules = ranked_rules.select(
        build_tier_key(_rank_to_tier(F.col("place"))),
        "place",
        "confidence",
        "companion_id",
    )
    matched_rules = join_dimension(probes, tiered_rules, "shelf").filter(
        F.col("place") <= F.col("reach")
    )

    best_rule = F.min(
        F.struct((-F.col("confidence")).alias("negated"), "because_of")
    ).alias("best")
    candidates = matched_rules.groupBy(
        CUSTOMER_UNIQUE_ID, F.col("companion_id").alias("product_id")
    ).agg(best_rule)
    unpurchased = candidates.join(
        purchases, [CUSTOMER_UNIQUE_ID, "product_id"], "left_anti"
    ).withColumn("score", -F.col("best.negated"))
    rank = F.row_number().over(
        Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(F.desc("score"), "product_id")
    )
    recommendations = unpurchased.select(
        CUSTOMER_UNIQUE_ID,
        rank.alias("recommendation_rank"),
        "product_id",
        "score",
        "best.because_of",
    )
    return recommendations.filter(F.col("recommendation_rank") <= n)

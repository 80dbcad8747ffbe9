"""Check association rules and recommendations against brute-force pair enumeration. All baskets are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tillworks.operators import baskets
from tillworks.sources.local import create_local_dataframe

BASKET_LINES_SCHEMA = "order_id string, customer_unique_id string, product_id string"


def brute_force_pairs(lines, min_orders):
    products_by_order = defaultdict(set)
    for order, _, product in lines:
        products_by_order[order].add(product)
    order_counts = Counter(
        product for basket in products_by_order.values() for product in basket
    )
    pair_counts = Counter(
        pair
        for basket in products_by_order.values()
        for pair in permutations(basket, 2)
    )
    return [
        (
            a,
            b,
            count,
            order_counts[a],
            order_counts[b],
            count / order_counts[a],
            count / order_counts[a] * len(products_by_order) / order_counts[b],
        )
        for (a, b), count in pair_counts.items()
        if count >= min_orders
    ]


def brute_force_recommendations(lines, pairs, n):
    for customer in {customer for _, customer, _ in lines}:
        purchased, best_by_product = {
            product for _, buyer, product in lines if buyer == customer
        }, {}
        candidates = sorted(
            (-row[5], row[1], row[0])
            for row in pairs
            if row[0] in purchased and row[1] not in purchased
        )
        for neg_confidence, product, antecedent in candidates:
            best_by_product.setdefault(product, (product, -neg_confidence, antecedent))
        yield from (
            (customer, rank, *recommendation)
            for rank, recommendation in enumerate(
                list(best_by_product.values())[:n], start=1
            )
        )


@pytest.mark.parametrize("min_orders, n", [(1, 2), (2, 5), (4, 1)])
def test_skewed_baskets_with_ties_and_wholesale_buyer(
    spark, monkeypatch, min_orders, n
):
    monkeypatch.setattr(baskets, "_SLICE_PRODUCTS", 4)
    rng = random.Random(min_orders)
    products = [f"{prefix}{index}" for index in range(30) for prefix in "pÉ😀"]
    lines = [
        (f"o{order}", f"u{order % 90 if order % 7 else 0}", product)
        for order in range(200)
        for product in {
            products[int(90 * rng.random() ** 3)]
            for _ in range(rng.choice([1, 2, 3, 4] * 6 + [70]))
        }
    ]
    lines_df = create_local_dataframe(spark, lines, BASKET_LINES_SCHEMA)
    expected = brute_force_pairs(lines, min_orders)
    rules_df = baskets.mine_association_rules(lines_df, min_orders)
    assert_rows_equal(rules_df, expected)
    assert_rows_equal(
        baskets.recommend_top_n(lines_df, rules_df, n),
        brute_force_recommendations(lines, expected, n),
    )


def test_bulk_order_is_fully_counted_without_enumerating_all_pairs(spark):
    bulk_order_df = spark.range(100_000).select(
        F.lit("bulk"), F.lit("wholesaler"), F.concat(F.lit("p"), "id")
    )
    small_order_lines = [
        ("o1", "u1", "p1"),
        ("o1", "u1", "p99999"),
        ("o2", "u2", "p1"),
        ("o2", "u2", "other"),
    ]
    lines_df = create_local_dataframe(
        spark, small_order_lines, BASKET_LINES_SCHEMA
    ).union(bulk_order_df)
    rules_df = baskets.mine_association_rules(lines_df)
    assert_rows_equal(
        rules_df,
        [("p1", "p99999", 2, 3, 2, 2 / 3, 1.0), ("p99999", "p1", 2, 2, 3, 1.0, 1.0)],
    )
    assert_rows_equal(
        baskets.recommend_top_n(lines_df, rules_df), [("u2", 1, "p99999", 2 / 3, "p1")]
    )

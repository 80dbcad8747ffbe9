"""Cross-selling jobs: product bundles and personalised recommendations that support the segment strategies."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import baskets
from tillworks.sources.shop import ShopTables


def _read_basket_lines(spark: SparkSession, source: str) -> DataFrame:
    return baskets.build_basket_lines(
        *ShopTables(spark, source).tables(
            "shop_orders", "customers", "order_items", "products"
        )
    )


def bought_together(spark: SparkSession, source: str, min_orders: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their confidence and lift."""
    return baskets.mine_association_rules(_read_basket_lines(spark, source), min_orders)


def product_recommendations(
    spark: SparkSession, source: str, n: int = 5, min_orders: int = 2
) -> DataFrame:
    """Recommend up to ``n`` unpurchased products per customer, based on co-occurrence with their past purchases."""
    basket_lines_df = _read_basket_lines(spark, source)
    return baskets.recommend_top_n(
        basket_lines_df, baskets.mine_association_rules(basket_lines_df, min_orders), n
    )


JOBS = (bought_together, product_recommendations)

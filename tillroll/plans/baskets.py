"""What is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import pair_counts
from tillroll.operators.sales import qualifying_sales
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.tables import SalesTables


def skus_bought_together(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Pairs of SKUs in the same marketplace order, and how much more often than by chance.

    A basket is the set of SKUs of an order's qualifying lines; units and repeated lines
    don't matter, and the shopper may be unknown.  ``lift`` above 1 means that the two
    share more baskets than independent SKUs would.
    """
    lines = qualifying_sales(SalesTables(spark, data_dir).order_lines, settings)
    baskets = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("sku_id")).alias("items"))
    orders = baskets.select(F.explode("items").alias("sku")).groupBy("sku").agg(F.count("*").alias("orders"))
    total = baskets.agg(F.count("*").cast("double")).scalar()
    return (
        pair_counts(baskets)
        .join(orders.toDF("a", "orders_a"), "a")
        .join(orders.toDF("b", "orders_b"), "b")
        .select(
            F.col("a").alias("sku_a"),
            F.col("b").alias("sku_b"),
            F.col("baskets").alias("orders_both"),
            "orders_a",
            "orders_b",
            (F.col("baskets") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )

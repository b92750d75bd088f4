"""How list prices changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.tables import SalesTables


def list_price_changes(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """The list prices of each SKU and the days on which they held, read from its order lines.

    A day's price is the one that most of its marketplace lines name, the higher of equals;
    undelivered lines and gifts name it too.  A price holds until the day before another
    one is seen, so days without lines end nothing.  The last price has no end.
    """
    lines = SalesTables(spark, data_dir).order_lines.where(
        (F.col("channel") == F.lit(settings.marketplace)) & (F.col("list_price") > 0) & F.col("paid_at").isNotNull()
    )
    # Counted before the shuffle, so a SKU in high demand sends no more than its prices a day.
    daily = (
        lines.groupBy("sku_id", F.to_date("paid_at").alias("day"), "list_price")
        .agg(F.count("*").alias("lines"))
        .groupBy("sku_id", "day")
        .agg(F.max(F.struct("lines", "list_price"))["list_price"].alias("list_price"))
    )
    by_day, by_start = (Window.partitionBy("sku_id").orderBy(c) for c in ("day", "valid_from"))
    return (
        daily.withColumn("previous_price", F.lag("list_price").over(by_day))
        .where("previous_price is null or previous_price <> list_price")
        .withColumnRenamed("day", "valid_from")
        .select(
            "sku_id",
            "valid_from",
            F.date_sub(F.lead("valid_from").over(by_start), 1).alias("valid_to"),
            "list_price",
            "previous_price",
        )
    )

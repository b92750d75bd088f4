"""Member profile and reseller watchlist queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import members as mb
from tillroll.operators.reports import sorted_by
from tillroll.operators.sales import member_sales, social_member_lines
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.tables import SalesTables


def member_profile(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Each member's gender label, birthday, age in 365-day years and has_kid."""
    t = SalesTables(spark, data_dir)
    return mb.member_profile(t.members, t.member_relatives, settings)


def members_with_kids(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Members known to have a child, each once."""
    t = SalesTables(spark, data_dir)
    return mb.members_with_kids(t.member_relatives, t.members, settings)


def member_age_counts(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Members per age in whole 365-day years; no birthday is its own group."""
    profile = member_profile(spark, data_dir, settings)
    return sorted_by(profile.groupBy("age").agg(F.count(F.lit(1)).alias("members")), ["age"])


def watchlisted_shoppers(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Shoppers with any order on the reseller watchlist, and how many listed orders."""
    t = SalesTables(spark, data_dir)
    return mb.watchlisted_shoppers(t.order_lines, t.watchlist_orders)


def watchlist_order_matches(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Which listed ids match an order once commas are removed, and by how many shoppers."""
    t = SalesTables(spark, data_dir)
    return mb.watchlist_order_matches(t.order_lines, t.watchlist_orders)


def cross_channel_members(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """What each member bought on the marketplace and the social channel, and when.

    Both channels are reduced to one row per member before they meet, so no line is
    joined.  ``channels`` tells members of both from those of one.
    """
    t = SalesTables(spark, data_dir)
    feeds = {
        "marketplace": member_sales(t.order_lines, settings).select(
            "member_id", "order_id", "list_amount", F.to_date("paid_at").alias("day")
        ),
        "social": social_member_lines(t.social_sales, settings, window_only=False).select(
            "member_id", "order_id", "list_amount", F.col("sale_date").alias("day")
        ),
    }
    totals = [
        lines.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.countDistinct("order_id").alias(f"{channel}_orders"),
            F.sum("list_amount").alias(f"{channel}_sales"),
            F.min("day").alias(f"{channel}_first"),
            F.max("day").alias(f"{channel}_last"),
        )
        for channel, lines in feeds.items()
    ]
    on_both = totals[0].join(totals[1], "member_id", "full")
    columns = []
    for channel in feeds:
        columns += [
            F.coalesce(f"{channel}_orders", F.lit(0)).alias(f"{channel}_orders"),
            F.coalesce(f"{channel}_sales", F.lit(0)).cast("decimal(28,2)").alias(f"{channel}_sales"),
            f"{channel}_first",
            f"{channel}_last",
        ]
    return on_both.select(
        "member_id",
        F.when(F.col("social_orders").isNull(), "marketplace")
        .when(F.col("marketplace_orders").isNull(), "social")
        .otherwise("both")
        .alias("channels"),
        *columns,
    )

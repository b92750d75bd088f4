"""Social-channel member sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.calendar import attach_fiscal_period
from tillroll.operators.products import attach_product, store_novelty
from tillroll.operators.reports import sorted_by
from tillroll.operators.sales import social_member_lines
from tillroll.plans.facts import build_product_sales_fact
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.tables import SalesTables


def build_social_sales_by_line(t: SalesTables, settings: ReportSettings) -> DataFrame:
    """Social window sales and members per product line; days missing from the
    calendar have no period and are dropped."""
    lines = social_member_lines(t.social_sales, settings, window_only=True)
    placed = attach_fiscal_period(lines, t.fiscal_calendar, "sale_date", "sale_year").where(
        F.col("sale_year").isNotNull()
    )
    prod = attach_product(placed, t.products, ["product_line"])
    return prod.groupBy("product_line").agg(
        F.sum("list_amount").alias("total_sales"), F.countDistinct("member_id").alias("members")
    )


def social_sales_ytd_by_line(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Social member sales in the 2024 window by product line."""
    return sorted_by(build_social_sales_by_line(SalesTables(spark, data_dir), settings), ["product_line"])


def social_sales_ytd_by_store(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Social member sales in the 2024 window by store and store novelty."""
    t = SalesTables(spark, data_dir)
    lines = social_member_lines(t.social_sales, settings, window_only=True)
    launch_cols = [c for _, c in settings.store_launch_columns]
    prod = attach_product(lines, t.products, launch_cols)
    out = prod.groupBy("store_id", store_novelty("store_id", settings).alias("novelty_ytd")).agg(
        F.sum("list_amount").alias("total_sales"), F.countDistinct("member_id").alias("members")
    )
    return sorted_by(out, ["store_id", "novelty_ytd"])


def channel_sales_ytd_by_line(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Latest-window sales by product line: identified marketplace against social members.

    The channels are compared by product line only; a side with no sales for
    a line shows 0.
    """
    t = SalesTables(spark, data_dir)
    latest = settings.ytd_periods[-1]
    market = (
        build_product_sales_fact(t, settings)
        .where(F.col("period_ytd") == F.lit(latest))
        .groupBy("product_line")
        .agg(F.sum("list_amount").alias("marketplace_sales"))
    )
    social = build_social_sales_by_line(t, settings).select(
        F.col("product_line").alias("_s_line"), F.col("total_sales").alias("_social")
    )
    joined = market.join(social, market["product_line"].eqNullSafe(social["_s_line"]), "full_outer")
    zero = F.lit(0).cast("decimal(28,2)")
    out = joined.select(
        F.when(F.col("_s_line").isNotNull() | F.col("product_line").isNotNull(),
               F.coalesce("product_line", "_s_line")).alias("product_line"),
        F.coalesce(F.col("marketplace_sales"), zero).cast("decimal(28,2)").alias("marketplace_sales"),
        F.coalesce(F.col("_social"), zero).cast("decimal(28,2)").alias("social_sales"),
    )
    return sorted_by(out, ["product_line"])


def social_sales_ytd_by_life_stage(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Social member sales of the current window by yearly and monthly life stage.

    Each window line takes the stages of its member in its fiscal month, judged
    from the member's registration day on the channel and whether the member
    bought in the previous fiscal year.
    """
    from tillroll.plans.lifecycle import build_social_member_stages

    staged = build_social_member_stages(SalesTables(spark, data_dir), settings)
    out = staged.groupBy("life_stage_fy", "life_stage_ytd").agg(
        F.sum("list_amount").alias("total_sales"), F.countDistinct("member_id").alias("members")
    )
    return sorted_by(out, ["life_stage_fy", "life_stage_ytd"])

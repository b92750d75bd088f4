"""Marketplace member sales reports: by life stage, price tier, city tier,
gender, reseller flag, novelty and household."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import in_window, in_windows
from tillroll.functions.labels import gender_label, launched_in
from tillroll.operators.calendar import attach_fiscal_period
from tillroll.operators.geography import attach_city_segment, attach_delivery_city, delivery_cities
from tillroll.operators.members import members_with_kids, watchlisted_shoppers
from tillroll.operators.products import attach_product, flag_adult, with_price_tier
from tillroll.operators.reports import sorted_by
from tillroll.operators.sales import member_sales
from tillroll.plans.lifecycle import build_shopper_months
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.tables import SalesTables


def build_member_lines(t: SalesTables, settings: ReportSettings) -> DataFrame:
    """Qualified member lines with sale day, fiscal year and month."""
    lines = member_sales(t.order_lines, settings).withColumn("sale_date", F.to_date("paid_at"))
    return attach_fiscal_period(lines, t.fiscal_calendar, "sale_date", "sale_year", "sale_month")


def _full_years(df: DataFrame, settings: ReportSettings) -> DataFrame:
    """Keep the reported full fiscal years and label them '<year>_fy'."""
    return df.where(F.col("sale_year").isin(*settings.fiscal_years)).withColumn(
        "period_fy", F.concat(F.col("sale_year").cast("string"), F.lit("_fy"))
    )


MONEY_SUM = "decimal(28,2)"


def presum(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Reduce lines to one row per ``keys`` with their sales and line count.

    Shuffled joins then see one row per key instead of every line, so a hot
    shopper or member arrives as a handful of rows.
    """
    return lines.groupBy(*keys).agg(
        F.sum("list_amount").alias("_sales"), F.count(F.lit(1)).alias("_lines")
    )


def total(col: str = "_sales") -> Column:
    """Sum of pre-summed sales, typed as a sum of line amounts."""
    return F.sum(col).cast(MONEY_SUM)


def attach_shopper_months(lines: DataFrame, months: DataFrame) -> DataFrame:
    """Join the per-(shopper, year, month) attributes; NULL year/month match NULL."""
    m = months.select(
        *[F.col(c).alias(f"_m_{c}") if c in ("shopper_id", "sale_year", "sale_month") else F.col(c)
          for c in months.columns]
    )
    cond = (
        (lines["shopper_id"] == m["_m_shopper_id"])
        & lines["sale_year"].eqNullSafe(m["_m_sale_year"])
        & lines["sale_month"].eqNullSafe(m["_m_sale_month"])
    )
    return lines.join(m, cond, "left").drop("_m_shopper_id", "_m_sale_year", "_m_sale_month")


def member_sales_by_life_stage_fy(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Full fiscal year member sales and shoppers by yearly life stage."""
    t = SalesTables(spark, data_dir)
    lines = _full_years(build_member_lines(t, settings), settings)
    sums = presum(lines, ["shopper_id", "sale_year", "sale_month", "period_fy"])
    staged = attach_shopper_months(sums, build_shopper_months(t, settings).select(
        "shopper_id", "sale_year", "sale_month", "life_stage_fy"))
    out = staged.groupBy("period_fy", "life_stage_fy").agg(
        total().alias("total_sales"), F.countDistinct("shopper_id").alias("shoppers")
    )
    return sorted_by(out, ["period_fy", "life_stage_fy"])


def member_sales_by_life_stage_ytd(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Year-to-date member sales and shoppers by monthly life stage."""
    t = SalesTables(spark, data_dir)
    lines = build_member_lines(t, settings).where(
        in_windows("sale_date", settings.ytd_windows) & F.col("sale_year").isNotNull()
    )
    sums = presum(lines, ["shopper_id", "sale_year", "sale_month"]).withColumn(
        "period_ytd", F.concat(F.col("sale_year").cast("string"), F.lit("_ytd"))
    )
    staged = attach_shopper_months(sums, build_shopper_months(t, settings).select(
        "shopper_id", "sale_year", "sale_month", "life_stage_ytd"))
    out = staged.groupBy("period_ytd", "life_stage_ytd").agg(
        total().alias("total_sales"), F.countDistinct("shopper_id").alias("shoppers")
    )
    return sorted_by(out, ["period_ytd", "life_stage_ytd"])


def member_sales_by_price_tier(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Full fiscal year member sales by audience and retail price tier.

    Every lookup here is a small fixed table, joined where the lines are read.
    """
    t = SalesTables(spark, data_dir)
    lines = _full_years(build_member_lines(t, settings), settings)
    sums = presum(lines, ["sku_id", "period_fy"])
    priced = with_price_tier(flag_adult(attach_product(sums, t.products, ["retail_price"]), t.sku_lists), settings)
    out = priced.groupBy("period_fy", "adult_flag", "price_tier").agg(total().alias("total_sales"))
    return sorted_by(out, ["period_fy", "adult_flag", "price_tier"])


def member_sales_by_city_tier(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Full fiscal year member sales by delivery city tier (orders with two
    cities count twice)."""
    t = SalesTables(spark, data_dir)
    lines = _full_years(build_member_lines(t, settings), settings)
    sums = presum(lines, ["order_id", "period_fy"])
    placed = attach_delivery_city(sums, delivery_cities(t.order_headers, settings))
    tiered = attach_city_segment(placed, t.cities, settings, with_type=False)
    out = tiered.groupBy("period_fy", "city_tier").agg(total().alias("total_sales"))
    return sorted_by(out, ["period_fy", "city_tier"])


def member_sales_by_gender(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Full fiscal year member sales and members by gender label."""
    t = SalesTables(spark, data_dir)
    lines = _full_years(build_member_lines(t, settings), settings)
    sums = presum(lines, ["member_id", "period_fy"])
    mem = t.members.select(F.col("member_id").alias("_mem_id"), "gender_code")
    joined = sums.join(mem, sums["member_id"] == mem["_mem_id"], "left")
    out = joined.groupBy("period_fy", gender_label("gender_code").alias("gender")).agg(
        total().alias("total_sales"), F.countDistinct("member_id").alias("members")
    )
    return sorted_by(out, ["period_fy", "gender"])


def watchlist_sales_share(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Full fiscal year member sales of known resellers against other shoppers."""
    t = SalesTables(spark, data_dir)
    lines = _full_years(build_member_lines(t, settings), settings)
    sums = presum(lines, ["shopper_id", "period_fy"])
    listed = watchlisted_shoppers(t.order_lines, t.watchlist_orders).select(
        F.col("shopper_id").alias("_listed")
    )
    joined = sums.join(listed, sums["shopper_id"] == listed["_listed"], "left")
    flag = F.when(F.col("_listed").isNotNull(), F.lit("y")).otherwise(F.lit("n"))
    out = joined.groupBy("period_fy", flag.alias("watchlist_flag")).agg(
        total().alias("total_sales"),
        F.countDistinct("shopper_id").alias("shoppers"),
        F.sum("_lines").alias("lines"),
    )
    return sorted_by(out, ["period_fy", "watchlist_flag"])


def novelty_sales_ytd(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Member sales of the latest YTD window from newly launched products against the rest."""
    t = SalesTables(spark, data_dir)
    window = settings.ytd_windows[-1]
    lines = build_member_lines(t, settings).where(
        in_window(F.col("sale_date"), window) & F.col("sale_year").isNotNull()
    )
    sums = presum(lines, ["sku_id"])
    prod = attach_product(sums, t.products, ["marketplace_launch"])
    out = prod.groupBy(launched_in("marketplace_launch", settings.novelty_window).alias("novelty_ytd")).agg(
        total().alias("total_sales"), F.countDistinct("sku_id").alias("skus")
    )
    return sorted_by(out, ["novelty_ytd"])


def kid_household_sales(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Full fiscal year member sales of members with a child against those without."""
    t = SalesTables(spark, data_dir)
    lines = _full_years(build_member_lines(t, settings), settings)
    sums = presum(lines, ["member_id", "period_fy"])
    kids = members_with_kids(t.member_relatives, t.members, settings).select(
        F.col("member_id").alias("_kid")
    )
    joined = sums.join(kids, sums["member_id"] == kids["_kid"], "left")
    flag = F.when(F.col("_kid").isNotNull(), F.lit("y")).otherwise(F.lit("n"))
    out = joined.groupBy("period_fy", flag.alias("has_kid")).agg(
        total().alias("total_sales"), F.countDistinct("member_id").alias("members")
    )
    return sorted_by(out, ["period_fy", "has_kid"])


def member_sales_ytd_by_price_tier(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Year-to-date member sales by audience and retail price tier.

    The year-to-date counterpart of the full-year price-tier report: lines in
    a YTD window on a calendar day, labelled '<fiscal year>_ytd'.
    """
    t = SalesTables(spark, data_dir)
    lines = build_member_lines(t, settings).where(
        in_windows("sale_date", settings.ytd_windows) & F.col("sale_year").isNotNull()
    ).withColumn("period_ytd", F.concat(F.col("sale_year").cast("string"), F.lit("_ytd")))
    sums = presum(lines, ["sku_id", "period_ytd"])
    priced = with_price_tier(flag_adult(attach_product(sums, t.products, ["retail_price"]), t.sku_lists), settings)
    out = priced.groupBy("period_ytd", "adult_flag", "price_tier").agg(total().alias("total_sales"))
    return sorted_by(out, ["period_ytd", "adult_flag", "price_tier"])

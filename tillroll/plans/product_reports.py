"""Product sales reports over the product sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.calendar import attach_fiscal_period
from tillroll.operators.reports import ReportSpec, many_reports, sales_by, sorted_by
from tillroll.operators.sales import all_channel_sales, qualifying_sales
from tillroll.plans.facts import build_product_sales_fact
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.sinks import replace_table
from tillroll.sources.tables import SalesTables


def _fact(
    spark: SparkSession, data_dir: str, settings: ReportSettings, with_product: bool = True
) -> DataFrame:
    """The product sales fact; reports that group by no product column skip
    the product lookup, which never changes the rows (products are unique on
    the SKU) but which Spark cannot drop by itself."""
    return build_product_sales_fact(SalesTables(spark, data_dir), settings, with_product=with_product)


def sales_fy_by_line(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Full fiscal year sales at list price by product line."""
    return sales_by(_fact(spark, data_dir, settings), "period_fy", settings.fy_periods, ["product_line"])


def sales_ytd_by_line(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Year-to-date sales at list price by product line."""
    return sales_by(_fact(spark, data_dir, settings), "period_ytd", settings.ytd_periods, ["product_line"])


def sales_fy_by_focus_sku(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Full fiscal year sales of each focus SKU, counted only on its focus days."""
    return sales_by(
        _fact(spark, data_dir, settings, with_product=False), "period_fy", settings.fy_periods, ["sku_id"],
        where=F.col("focus_flag") == F.lit("y"),
    )


def sales_ytd_by_focus_sku(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Year-to-date sales of each focus SKU, counted only on its focus days."""
    return sales_by(
        _fact(spark, data_dir, settings, with_product=False), "period_ytd", settings.ytd_periods, ["sku_id"],
        where=F.col("focus_flag") == F.lit("y"),
    )


def sales_fy_by_audience(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Full fiscal year sales split into adult-audience SKUs and others."""
    return sales_by(_fact(spark, data_dir, settings, with_product=False), "period_fy", settings.fy_periods, ["adult_flag"])


def sales_ytd_by_audience(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Year-to-date sales split into adult-audience SKUs and others."""
    return sales_by(_fact(spark, data_dir, settings, with_product=False), "period_ytd", settings.ytd_periods, ["adult_flag"])


def sales_fy_total(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Total identified marketplace sales per full fiscal year."""
    return sales_by(_fact(spark, data_dir, settings, with_product=False), "period_fy", settings.fy_periods, [])


def sales_ytd_total(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Total identified marketplace sales per year-to-date window."""
    return sales_by(_fact(spark, data_dir, settings, with_product=False), "period_ytd", settings.ytd_periods, [])


def product_report_specs(settings: ReportSettings) -> list[ReportSpec]:
    """The eight product reports: (name, period column, periods, group columns)."""
    focus = F.col("focus_flag") == F.lit("y")
    fy, ytd = settings.fy_periods, settings.ytd_periods
    return [
        ReportSpec("fy_by_line", "period_fy", fy, ("product_line",)),
        ReportSpec("ytd_by_line", "period_ytd", ytd, ("product_line",)),
        ReportSpec("fy_by_focus_sku", "period_fy", fy, ("sku_id",), focus),
        ReportSpec("ytd_by_focus_sku", "period_ytd", ytd, ("sku_id",), focus),
        ReportSpec("fy_by_audience", "period_fy", fy, ("adult_flag",)),
        ReportSpec("ytd_by_audience", "period_ytd", ytd, ("adult_flag",)),
        ReportSpec("fy_total", "period_fy", fy),
        ReportSpec("ytd_total", "period_ytd", ytd),
    ]


def build_product_reports(fact: DataFrame, settings: ReportSettings) -> DataFrame:
    """All eight product reports from one pass over the fact."""
    return many_reports(fact, product_report_specs(settings), ["dim"]).select(
        "report", "period", "dim", "total_sales"
    )


def product_sales_reports(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = STANDARD,
    table: str = "product_sales_reports",
) -> DataFrame:
    """Run the eight product reports from one fact in a single job and replace
    the table ``table`` with their rows; returns the stored table."""
    reports = build_product_reports(_fact(spark, data_dir, settings), settings)
    return replace_table(reports, table)


def top_skus_by_sales(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """The best-selling SKUs of each full fiscal year (top ``settings.top_skus``).

    Sales are first reduced to one row per (period, SKU); only that small table
    is ranked, so the window holds one row per SKU and period.
    """
    t = SalesTables(spark, data_dir)
    fact = build_product_sales_fact(t, settings, with_product=False)
    per_sku = (
        fact.where(F.col("period_fy").isin(*settings.fy_periods))
        .groupBy("period_fy", "sku_id")
        .agg(F.sum("list_amount").alias("total_sales"))
    )
    w = Window.partitionBy("period_fy").orderBy(F.desc("total_sales"), F.asc("sku_id"))
    top = per_sku.withColumn("sales_rank", F.row_number().over(w)).where(
        F.col("sales_rank") <= settings.top_skus
    )
    prod = t.products.select(F.col("sku_id").alias("_p_sku"), "product_line")
    out = top.join(prod, top["sku_id"] == prod["_p_sku"], "left").select(
        "period_fy", "sales_rank", "sku_id", "product_line", "total_sales"
    )
    return sorted_by(out, ["period_fy", "sales_rank"])


def approx_distinct_shoppers_by_period(
    spark, data_dir, settings: ReportSettings = STANDARD, relative_sd: float = 0.01
) -> DataFrame:
    """Estimated distinct shoppers per FY and YTD period (HyperLogLog++).

    Each map task keeps a fixed-size sketch per period, so the shuffle and the
    memory do not grow with the number of shoppers; ``relative_sd`` 0.01 keeps
    the estimate well within 5% of the exact count.
    """
    fact = _fact(spark, data_dir, settings, with_product=False)
    fy = fact.where(F.col("period_fy").isin(*settings.fy_periods)).select(
        F.col("period_fy").alias("period"), "shopper_id"
    )
    ytd = fact.where(F.col("period_ytd").isin(*settings.ytd_periods)).select(
        F.col("period_ytd").alias("period"), "shopper_id"
    )
    est = fy.unionByName(ytd).groupBy("period").agg(
        F.approx_count_distinct("shopper_id", relative_sd).alias("shoppers_estimate")
    )
    return sorted_by(est, ["period"])


def sales_by_fiscal_month(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Qualifying marketplace sales, lines and orders per fiscal year and month."""
    t = SalesTables(spark, data_dir)
    lines = qualifying_sales(t.order_lines, settings).withColumn("_day", F.to_date("paid_at"))
    placed = attach_fiscal_period(lines, t.fiscal_calendar, "_day", "fiscal_year", "fiscal_month")
    out = placed.groupBy("fiscal_year", "fiscal_month").agg(
        F.sum("list_amount").alias("total_sales"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
    )
    return sorted_by(out, ["fiscal_year", "fiscal_month"])


def sales_fy_by_store_channel(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Full fiscal year qualifying sales and orders per order channel."""
    t = SalesTables(spark, data_dir)
    lines = all_channel_sales(t.order_lines, settings).withColumn("_day", F.to_date("paid_at"))
    placed = attach_fiscal_period(lines, t.fiscal_calendar, "_day", "_fy")
    out = (
        placed.where(F.col("_fy").isin(*settings.fiscal_years))
        .groupBy(F.concat(F.col("_fy").cast("string"), F.lit("_fy")).alias("period_fy"), "channel")
        .agg(F.sum("list_amount").alias("total_sales"), F.countDistinct("order_id").alias("orders"))
    )
    return sorted_by(out, ["period_fy", "channel"])


def sku_price_tiers(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Each product's adult-audience flag and retail price tier."""
    from tillroll.operators.products import sku_price_tiers as tiers

    t = SalesTables(spark, data_dir)
    return tiers(t.products, t.sku_lists, settings)


def sku_novelty(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Whether each product is new in the 2024 YTD window, per selling place."""
    from tillroll.operators.products import sku_novelty as novelty

    return novelty(SalesTables(spark, data_dir).products, settings)

"""Validation queries: exception labels, row multiplication, report
consistency, calendar gaps and unmatched keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import in_windows
from tillroll.functions.labels import gender_label
from tillroll.operators.calendar import calendar_gaps as find_calendar_gaps
from tillroll.operators.geography import OTHER_TYPE, delivery_cities
from tillroll.operators.lifecycle import marketplace_order_sequence
from tillroll.operators.products import adult_list, attach_product, focus_windows
from tillroll.operators.reports import sorted_by
from tillroll.operators.sales import member_history, member_sales, qualifying_sales, social_member_lines
from tillroll.plans.city_reports import build_city_reports
from tillroll.plans.facts import build_city_sales_fact, build_product_sales_fact
from tillroll.plans.lifecycle import build_shopper_months, build_social_first_payment
from tillroll.plans.member_reports import attach_shopper_months, build_member_lines, presum, total
from tillroll.plans.product_reports import build_product_reports
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.tables import SalesTables

MONEY_SUM = "decimal(28,2)"


def calendar_gaps(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Days missing from the fiscal calendar inside its span, and repeated days."""
    return sorted_by(find_calendar_gaps(SalesTables(spark, data_dir).fiscal_calendar), ["cal_date"])


def unknown_sku_sales(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Qualifying marketplace sales per SKU missing from the product table."""
    t = SalesTables(spark, data_dir)
    lines = qualifying_sales(t.order_lines, settings)
    prods = t.products.select(F.col("sku_id").alias("_p_sku"))
    missing = lines.join(prods, lines["sku_id"] == prods["_p_sku"], "left_anti")
    out = missing.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("list_amount").alias("total_sales"),
        F.min("paid_at").alias("first_paid"),
        F.max("paid_at").alias("last_paid"),
    )
    return out


def unranked_member_orders(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Member mart orders with no rank, because the history judges their lines
    by the other gift flag.

    An order has a rank exactly when it occurs in the purchase history, so the
    history's distinct order ids stand in for the ranking itself.
    """
    t = SalesTables(spark, data_dir)
    lines = member_sales(t.order_lines, settings)
    ranked = member_history(t.order_lines, settings).select(F.col("order_id").alias("_ranked")).distinct()
    orphans = lines.join(ranked, lines["order_id"] == ranked["_ranked"], "left_anti")
    out = orphans.groupBy("order_id").agg(
        F.min("shopper_id").alias("shopper_id"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("list_amount").alias("total_sales"),
    )
    return out


def social_payment_gaps(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Social window orders with no payment in either feed (they rank last)."""
    t = SalesTables(spark, data_dir)
    lines = social_member_lines(t.social_sales, settings, window_only=True)
    paid = build_social_first_payment(t, settings).select(F.col("order_id").alias("_paid"))
    unpaid = lines.join(paid, lines["order_id"] == paid["_paid"], "left_anti")
    out = unpaid.groupBy("order_id").agg(
        F.min("member_id").alias("member_id"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("list_amount").alias("total_sales"),
    )
    return out


def first_vs_repeat_order_sales(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Full fiscal year member sales split into first, repeat and unranked orders.

    Lines are summed per (order, year) before the join to the order ranks.
    """
    t = SalesTables(spark, data_dir)
    lines = build_member_lines(t, settings).where(F.col("sale_year").isin(*settings.fiscal_years))
    sums = presum(lines, ["order_id", "sale_year"])
    ranks = marketplace_order_sequence(member_history(t.order_lines, settings)).select(
        F.col("order_id").alias("_r_order"), "order_rank"
    )
    joined = sums.join(ranks, sums["order_id"] == ranks["_r_order"], "left")
    kind = (
        F.when(F.col("order_rank") == 1, F.lit("first"))
        .when(F.col("order_rank") > 1, F.lit("repeat"))
        .otherwise(F.lit("unranked"))
    )
    out = joined.groupBy(
        F.concat(F.col("sale_year").cast("string"), F.lit("_fy")).alias("period_fy"),
        kind.alias("order_kind"),
    ).agg(total().alias("total_sales"), F.countDistinct("order_id").alias("orders"))
    return sorted_by(out, ["period_fy", "order_kind"])


def exception_label_audit(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Member mart lines whose label falls through to 'exception', per label.

    Each line is counted once: only lookups unique on their key are joined
    (calendar, products, shopper months, members).  All labels are computed
    in one aggregation and then unpivoted, so every label appears, with 0
    when no line has it.
    """
    t = SalesTables(spark, data_dir)
    lines = build_member_lines(t, settings).withColumn(
        "_in_ytd", in_windows("sale_date", settings.ytd_windows)
    )
    # One row per attribute combination, so shuffled lookups see few rows per shopper.
    lines = lines.groupBy("shopper_id", "member_id", "sale_year", "sale_month", "sku_id", "_in_ytd").agg(
        F.sum("list_amount").alias("list_amount"), F.count(F.lit(1)).alias("_lines")
    )
    lines = attach_product(lines, t.products, ["retail_price"])
    months = build_shopper_months(t, settings).select(
        "shopper_id", "sale_year", "sale_month", "life_stage_fy", "life_stage_ytd"
    )
    lines = attach_shopper_months(lines, months)
    mem = t.members.select(F.col("member_id").alias("_mem_id"), "gender_code")
    lines = lines.join(mem, lines["member_id"] == mem["_mem_id"], "left")
    conditions = {
        "period_fy": ~F.coalesce(F.col("sale_year").isin(*settings.fiscal_years), F.lit(False)),
        "period_ytd": ~F.col("_in_ytd"),
        "price_tier": F.col("retail_price").isNull(),
        "life_stage_fy": F.col("life_stage_fy") == F.lit("exception"),
        "life_stage_ytd": F.col("life_stage_ytd") == F.lit("exception"),
        "gender": gender_label("gender_code") == F.lit("exception"),
    }
    aggs = []
    for label, cond in conditions.items():
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("_lines"))), F.lit(0)).alias(f"{label}__lines"))
        aggs.append(
            F.coalesce(F.sum(F.when(cond, F.col("list_amount"))), F.lit(0)).cast(MONEY_SUM).alias(f"{label}__sales")
        )
    wide = lines.agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(
                F.lit(label).alias("label"),
                F.col(f"{label}__lines").cast("long").alias("lines"),
                F.col(f"{label}__sales").alias("total_sales"),
            )
            for label in conditions
        ])
    ).alias("_r")
    return wide.select(stacked).select("_r.*")


def row_multiplication_audit(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Lookup keys that occur more than once and so repeat sales rows in joins."""
    t = SalesTables(spark, data_dir)
    adult = (
        adult_list(t.sku_lists).groupBy(F.col("_adult_sku").alias("key"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(F.lit("adult_list").alias("source"), "key", "copies")
    )
    # Largest number of one SKU's focus windows covering a single day: a sweep
    # over window starts (+1) and the days after window ends (-1).
    win = focus_windows(t.sku_lists).where(
        F.col("_focus_start").isNotNull() & F.col("_focus_end").isNotNull()
    )
    events = win.select(
        F.col("_focus_sku").alias("key"),
        F.explode(F.array(
            F.struct(F.col("_focus_start").alias("day"), F.lit(1).alias("delta")),
            F.struct(F.date_add(F.col("_focus_end"), 1).alias("day"), F.lit(-1).alias("delta")),
        )).alias("_e"),
    ).select("key", "_e.day", "_e.delta")
    sweep = Window.partitionBy("key").orderBy("day", "delta").rowsBetween(Window.unboundedPreceding, 0)
    focus = (
        events.withColumn("_open", F.sum("delta").over(sweep))
        .groupBy("key").agg(F.max("_open").cast("long").alias("copies"))
        .select(F.lit("focus_overlap").alias("source"), "key", "copies")
    )
    cities_per_order = (
        delivery_cities(t.order_headers, settings)
        .groupBy(F.col("order_id").cast("string").alias("key"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(F.lit("order_cities").alias("source"), "key", "copies")
    )
    city_rows = (
        t.cities.groupBy(F.col("city").alias("key")).agg(F.count(F.lit(1)).alias("copies"))
        .select(F.lit("city_lookup").alias("source"), "key", "copies")
    )
    # An order is ranked once per shopper that bought it in the history.
    shoppers_per_order = (
        member_history(t.order_lines, settings).select("shopper_id", "order_id").distinct()
        .groupBy(F.col("order_id").cast("string").alias("key"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(F.lit("order_shoppers").alias("source"), "key", "copies")
    )
    out = adult.unionByName(focus).unionByName(cities_per_order).unionByName(city_rows).unionByName(
        shoppers_per_order
    )
    return out.where(F.col("copies") > 1)


def report_consistency_check(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Check that split reports add up to their totals in every period.

    Both report sets are computed in one pass over their facts; the checks
    then compare small per-period sums.
    """
    t = SalesTables(spark, data_dir)
    product = build_product_reports(build_product_sales_fact(t, settings), settings)
    city = build_city_reports(build_city_sales_fact(t, settings), settings)
    periods = list(settings.fy_periods) + list(settings.ytd_periods)

    def side(rows: DataFrame, check: str, split: list[str], split_where, total: list[str]) -> DataFrame:
        split_cond = F.col("_kind").isin(*split)
        if split_where is not None:
            split_cond = split_cond & split_where
        return rows.groupBy("period").agg(
            F.sum(F.when(split_cond, F.col("total_sales"))).alias("split_sales"),
            F.sum(F.when(F.col("_kind").isin(*total), F.col("total_sales"))).alias("total_sales"),
        ).select(F.lit(check).alias("check"), "period", "split_sales", "total_sales")

    kind = F.regexp_replace(F.col("report"), "^(fy|ytd)_", "")
    prod = product.withColumn("_kind", kind)
    cty = city.withColumn("_kind", kind)
    sums = (
        side(prod, "line_vs_total", ["by_line"], None, ["total"])
        .unionByName(side(prod, "audience_vs_total", ["by_audience"], None, ["total"]))
        .unionByName(side(
            cty, "city_vs_type", ["by_city", "by_city_type"],
            (F.col("_kind") == F.lit("by_city")) | (F.col("city_type") == F.lit(OTHER_TYPE)),
            ["by_city_type"],
        ))
    )
    skeleton = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(c) for c in ("line_vs_total", "audience_vs_total", "city_vs_type")])).alias("check"))
        .select("check", F.explode(F.array(*[F.lit(p) for p in periods])).alias("period"))
    )
    zero = F.lit(0).cast(MONEY_SUM)
    s = sums.select(F.col("check").alias("_c"), F.col("period").alias("_p"), "split_sales", "total_sales")
    joined = skeleton.join(s, (skeleton["check"] == s["_c"]) & (skeleton["period"] == s["_p"]), "left")
    out = joined.select(
        "check",
        "period",
        F.coalesce("split_sales", zero).cast(MONEY_SUM).alias("split_sales"),
        F.coalesce("total_sales", zero).cast(MONEY_SUM).alias("total_sales"),
    ).withColumn("gap", F.col("split_sales") - F.col("total_sales")).withColumn(
        "ok", F.col("gap") == F.lit(0)
    )
    return sorted_by(out, ["check", "period"])

"""Shopper lifecycle queries: registrations, yearly buyers, order sequences and
life stages, for the marketplace and the social channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.calendar import attach_fiscal_period
from tillroll.operators import lifecycle as lc
from tillroll.operators.members import watchlisted_shoppers
from tillroll.operators.reports import sorted_by
from tillroll.operators.sales import member_history, member_sales, social_member_lines
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.tables import SalesTables


# --- building blocks shared with the marts -----------------------------------


def build_registrations(t: SalesTables, settings: ReportSettings) -> DataFrame:
    """``shopper_id, registered_at, reg_year, reg_month`` per registered shopper."""
    return lc.registration_period(lc.first_registration(t.member_bindings, settings), t.fiscal_calendar)


def build_annual_member_shoppers(t: SalesTables, settings: ReportSettings) -> DataFrame:
    return lc.annual_history_shoppers(member_history(t.order_lines, settings), t.fiscal_calendar)


def build_annual_social_members(t: SalesTables, settings: ReportSettings) -> DataFrame:
    history = social_member_lines(t.social_sales, settings, window_only=False)
    return lc.annual_buyers(history, t.fiscal_calendar, "member_id", F.col("sale_date"))


def build_marketplace_order_sequence(t: SalesTables, settings: ReportSettings) -> DataFrame:
    return lc.marketplace_order_sequence(member_history(t.order_lines, settings))


def build_social_first_payment(t: SalesTables, settings: ReportSettings) -> DataFrame:
    return lc.social_first_payment(t.order_lines, t.b2b_order_lines, settings)


def build_social_order_sequence(t: SalesTables, settings: ReportSettings) -> DataFrame:
    history = social_member_lines(t.social_sales, settings, window_only=False)
    return lc.social_order_sequence(history, build_social_first_payment(t, settings))


def build_shopper_months(
    t: SalesTables,
    settings: ReportSettings,
    with_watchlist: bool = False,
    months: DataFrame | None = None,
) -> DataFrame:
    """One row per (member shopper, fiscal year, fiscal month) of sale.

    Carries registration, the prior-year flag and both life stages (and the
    reseller flag on request).  Marts join this table on all three keys, so a
    hot shopper's lines spread over its months instead of one join key.
    ``months`` gives the distinct (shopper, year, month) keys when the caller
    already has them; otherwise they are taken from the member lines.
    """
    if months is None:
        lines = member_sales(t.order_lines, settings).select(
            "shopper_id", F.to_date("paid_at").alias("_day")
        )
        months = (
            attach_fiscal_period(lines, t.fiscal_calendar, "_day", "sale_year", "sale_month")
            .select("shopper_id", "sale_year", "sale_month")
            .distinct()
        )
    reg = build_registrations(t, settings).withColumnRenamed("shopper_id", "_reg_shopper")
    out = months.join(reg, months["shopper_id"] == reg["_reg_shopper"], "left").drop("_reg_shopper")
    out = lc.flag_prior_year_buyer(out, build_annual_member_shoppers(t, settings), "shopper_id", "sale_year")
    out = lc.with_life_stages(out)
    if with_watchlist:
        listed = watchlisted_shoppers(t.order_lines, t.watchlist_orders).select(
            F.col("shopper_id").alias("_listed")
        )
        out = out.join(listed, out["shopper_id"] == listed["_listed"], "left").withColumn(
            "watchlist_flag", F.when(F.col("_listed").isNotNull(), "y").otherwise("n")
        ).drop("_listed")
    return out


# --- queries -------------------------------------------------------------------


def shopper_first_registration(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Each marketplace shopper's first binding before the cutoff, with its fiscal period."""
    return build_registrations(SalesTables(spark, data_dir), settings).select(
        "shopper_id", "registered_at", "reg_year", "reg_month"
    )


def monthly_new_registrations(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Registered shoppers per fiscal year and month of their first binding."""
    reg = build_registrations(SalesTables(spark, data_dir), settings)
    out = reg.groupBy("reg_year", "reg_month").agg(F.count(F.lit(1)).alias("shoppers"))
    return sorted_by(out, ["reg_year", "reg_month"])


def annual_member_shoppers(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Fiscal years in which each member shopper made a qualifying history purchase."""
    return build_annual_member_shoppers(SalesTables(spark, data_dir), settings)


def retained_shopper_years(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Shopper years that directly follow a year in which the shopper also bought."""
    return lc.retained_years(build_annual_member_shoppers(SalesTables(spark, data_dir), settings), "shopper_id")


def annual_social_members(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Fiscal years in which each social member made a member purchase before the cutoff."""
    return build_annual_social_members(SalesTables(spark, data_dir), settings)


def marketplace_order_sequence(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Each member shopper's orders numbered 1..n by first qualifying payment."""
    return build_marketplace_order_sequence(SalesTables(spark, data_dir), settings)


def social_first_payment(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """First payment time of each social order over both payment feeds."""
    return build_social_first_payment(SalesTables(spark, data_dir), settings)


def social_order_sequence(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Each social member's orders numbered by first payment, unpaid orders last."""
    return build_social_order_sequence(SalesTables(spark, data_dir), settings)


def marketplace_life_stage_by_month(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Yearly and monthly life stage of each member shopper in each fiscal month of sale."""
    return build_shopper_months(SalesTables(spark, data_dir), settings).select(
        "shopper_id", "sale_year", "sale_month", "reg_year", "reg_month",
        "prior_year_shopper", "life_stage_fy", "life_stage_ytd",
    )


def new_shoppers_by_month(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Member shoppers per fiscal month of sale and monthly life stage."""
    months = build_shopper_months(SalesTables(spark, data_dir), settings)
    out = months.groupBy("sale_year", "sale_month", "life_stage_ytd").agg(
        F.count(F.lit(1)).alias("shoppers")
    )
    return sorted_by(out, ["sale_year", "sale_month", "life_stage_ytd"])


def build_social_member_stages(t: SalesTables, settings: ReportSettings) -> DataFrame:
    """Social window lines with sale and registration periods, prior-year flag
    and life stages, one row per line."""
    lines = social_member_lines(t.social_sales, settings, window_only=True)
    placed = attach_fiscal_period(lines, t.fiscal_calendar, "sale_date", "sale_year", "sale_month")
    placed = attach_fiscal_period(placed, t.fiscal_calendar, "registered_on", "reg_year", "reg_month")
    flagged = lc.flag_prior_year_buyer(placed, build_annual_social_members(t, settings), "member_id", "sale_year")
    return lc.with_life_stages(flagged)


def social_life_stage_by_month(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Life stages of each social member per fiscal month of the 2024 window."""
    t = SalesTables(spark, data_dir)
    lines = social_member_lines(t.social_sales, settings, window_only=True)
    keys = lines.select("member_id", "sale_date", "registered_on")
    placed = attach_fiscal_period(keys, t.fiscal_calendar, "sale_date", "sale_year", "sale_month")
    months = placed.select("member_id", "sale_year", "sale_month", "registered_on").distinct()
    months = attach_fiscal_period(months, t.fiscal_calendar, "registered_on", "reg_year", "reg_month")
    flagged = lc.flag_prior_year_buyer(months, build_annual_social_members(t, settings), "member_id", "sale_year")
    return lc.with_life_stages(flagged).select(
        "member_id", "sale_year", "sale_month", "registered_on", "reg_year", "reg_month",
        "prior_year_shopper", "life_stage_fy", "life_stage_ytd",
    )


def registration_cohort_retention(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """How many shoppers of each registration month buy, and for how much, in every month after it.

    Months are fiscal; month 0 is that of the registration.  Purchases before it, and on
    days that the calendar lacks, are left out.
    """
    t = SalesTables(spark, data_dir)
    cohort = ["reg_year", "reg_month"]
    shoppers = build_registrations(t, settings).where("reg_year is not null and reg_month is not null")
    sizes = shoppers.groupBy(*cohort).agg(F.count("*").alias("cohort_shoppers"))
    # Summed by day before any lookup, so one shopper with many lines stays small.
    days = member_sales(t.order_lines, settings).groupBy("shopper_id", F.to_date("paid_at").alias("day")).agg(
        F.sum("list_amount").alias("sales")
    )
    months = (
        attach_fiscal_period(days, t.fiscal_calendar, "day", "sale_year", "sale_month")
        .groupBy("shopper_id", "sale_year", "sale_month")
        .agg(F.sum("sales").alias("sales"))
    )
    since = (F.col("sale_year") - F.col("reg_year")) * 12 + F.col("sale_month") - F.col("reg_month")
    return (
        months.join(shoppers, "shopper_id")
        .withColumn("months_since", since)
        .where("months_since >= 0")
        .groupBy(*cohort, "months_since")
        .agg(F.count("*").alias("active_shoppers"), F.sum("sales").cast("decimal(28,2)").alias("total_sales"))
        .join(sizes, cohort)
        .select(
            *cohort,
            "months_since",
            "cohort_shoppers",
            "active_shoppers",
            (F.col("active_shoppers") / F.col("cohort_shoppers")).alias("retention"),
            "total_sales",
        )
    )

"""Shopper lifecycle: registration, yearly buyers, order sequence, life stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import before_day
from tillroll.functions.labels import life_stage_fy, life_stage_ytd
from tillroll.operators.calendar import attach_fiscal_period
from tillroll.operators.ranking import number_within
from tillroll.settings import ReportSettings


def first_registration(bindings: DataFrame, settings: ReportSettings) -> DataFrame:
    """Each marketplace shopper's earliest shopper binding before the cutoff.

    Bindings of another id type or channel never count, even when earlier.
    Output: ``shopper_id, registered_at``; partial aggregation keeps the
    shuffle at one row per shopper and map task.
    """
    return (
        bindings.where(
            (F.col("id_type") == F.lit(settings.shopper_id_type))
            & (F.col("channel") == F.lit(settings.marketplace))
            & before_day("bound_at", settings.cutoff)
        )
        .groupBy(F.col("id_value").alias("shopper_id"))
        .agg(F.min("bound_at").alias("registered_at"))
    )


def registration_period(
    registrations: DataFrame, calendar: DataFrame, date_col: str = "registered_at"
) -> DataFrame:
    """Add ``reg_year`` and ``reg_month`` of the registration day."""
    with_day = registrations.withColumn("_reg_day", F.to_date(F.col(date_col)))
    return attach_fiscal_period(with_day, calendar, "_reg_day", "reg_year", "reg_month").drop(
        "_reg_day"
    )


def annual_buyers(
    history: DataFrame, calendar: DataFrame, key: str, day_expr
) -> DataFrame:
    """Distinct (buyer, fiscal year) pairs of a purchase history.

    A day missing from the calendar gives a NULL year, which is kept as its
    own pair.
    """
    days = history.select(F.col(key), day_expr.alias("_day"))
    return (
        attach_fiscal_period(days, calendar, "_day", "fiscal_year")
        .select(key, "fiscal_year")
        .distinct()
    )


def flag_prior_year_buyer(
    df: DataFrame, annual: DataFrame, key: str, year_col: str, flag_col: str = "prior_year_shopper"
) -> DataFrame:
    """True when the buyer also bought in the fiscal year just before ``year_col``.

    Only the immediately preceding year counts.  The pairs are unique, so the
    join never repeats rows; the year is shifted on the history side so the
    join stays an equi-join on both keys.
    """
    prev = annual.where(F.col("fiscal_year").isNotNull()).select(
        F.col(key).alias("_prev_key"), (F.col("fiscal_year") + 1).alias("_prev_next_year")
    )
    cond = (df[key] == prev["_prev_key"]) & (df[year_col] == prev["_prev_next_year"])
    return (
        df.join(prev, cond, "left")
        .withColumn(flag_col, F.col("_prev_key").isNotNull())
        .drop("_prev_key", "_prev_next_year")
    )


def retained_years(annual: DataFrame, key: str) -> DataFrame:
    """Buyer years that directly follow another year of the same buyer."""
    flagged = flag_prior_year_buyer(
        annual.where(F.col("fiscal_year").isNotNull()), annual, key, "fiscal_year", "_prior"
    )
    return flagged.where("_prior").select(key, "fiscal_year")


def order_sequence(
    orders: DataFrame, key: str, time_col: str = "order_time", rank_col: str = "order_rank"
) -> DataFrame:
    """Number each buyer's orders 1..n by order time, NULL times last, ties by order id.

    ``orders`` holds one row per (buyer, order).  The numbering is skew-safe
    (see :mod:`tillroll.operators.ranking`).
    """
    return number_within(orders, [key], F.to_date(time_col), [time_col, "order_id"], rank_col)


def order_days(history: DataFrame) -> DataFrame:
    """History reduced to (shopper, order, payment day) with the day's first payment.

    Both the order ranks and the yearly buyers are derived from this one
    aggregate, so a query that needs both reads the history once (Spark reuses
    the identical shuffle).
    """
    return history.groupBy("shopper_id", "order_id", F.to_date("paid_at").alias("pay_day")).agg(
        F.min("paid_at").alias("first_paid")
    )


def marketplace_order_sequence(history: DataFrame) -> DataFrame:
    """Rank a member shopper's orders by their earliest qualifying line.

    One row per (shopper, order); an order bought by two shoppers is ranked for
    each.  Aggregating lines to orders first keeps the ranking input small.
    """
    orders = order_days(history).groupBy("shopper_id", "order_id").agg(
        F.min("first_paid").alias("order_time")
    )
    return order_sequence(orders, "shopper_id").select(
        "shopper_id", "order_id", "order_time", "order_rank"
    )


def annual_history_shoppers(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct (shopper, fiscal year) of a marketplace purchase history."""
    days = order_days(history).select("shopper_id", "pay_day")
    return (
        attach_fiscal_period(days, calendar, "pay_day", "fiscal_year")
        .select("shopper_id", "fiscal_year")
        .distinct()
    )


def social_payment_filter(settings: ReportSettings):
    """Payment rows that count: social, delivered, not a gift, paid before the run date."""
    cond = (
        (F.col("channel") == F.lit(settings.social))
        & (F.col("is_delivered") == F.lit("Y"))
        & (F.col("is_gift") == F.lit("N"))
        & F.col("paid_at").isNotNull()
    )
    if settings.payment_run_date is None:
        return cond & (F.to_date("paid_at") < F.current_date())
    return cond & before_day("paid_at", settings.payment_run_date)


def social_payments(order_lines: DataFrame, b2b_lines: DataFrame, settings: ReportSettings) -> DataFrame:
    """Counting payment rows of both feeds: ``order_id, paid_at``."""
    cond = social_payment_filter(settings)
    return order_lines.where(cond).select("order_id", "paid_at").unionByName(
        b2b_lines.where(cond).select("order_id", "paid_at")
    )


def social_first_payment(
    order_lines: DataFrame, b2b_lines: DataFrame, settings: ReportSettings
) -> DataFrame:
    """First payment time of each social order over both payment feeds.

    Only delivered, non-gift lines paid before the run date count; no price
    test applies.  Each feed is reduced to one row per order on the map side
    before the shuffle.
    """
    feeds = social_payments(order_lines, b2b_lines, settings)
    return feeds.groupBy("order_id").agg(F.min("paid_at").alias("first_paid_at"))


def social_order_sequence(history: DataFrame, first_payment: DataFrame) -> DataFrame:
    """Rank a social member's orders by the order's first payment, unpaid last."""
    pairs = history.select("member_id", "order_id").distinct()
    pay = first_payment.select(F.col("order_id").alias("_pay_order"), "first_paid_at")
    orders = pairs.join(pay, pairs["order_id"] == pay["_pay_order"], "left").select(
        "member_id", "order_id", F.col("first_paid_at").alias("order_time")
    )
    return order_sequence(orders, "member_id").select(
        "member_id", "order_id", "order_time", "order_rank"
    )


def with_life_stages(df: DataFrame) -> DataFrame:
    """Add yearly and monthly life stages from reg/sale year and month columns."""
    return df.withColumn(
        "life_stage_fy", life_stage_fy("reg_year", "sale_year", "prior_year_shopper")
    ).withColumn(
        "life_stage_ytd",
        life_stage_ytd("reg_year", "reg_month", "sale_year", "sale_month", "prior_year_shopper"),
    )

"""The two enriched member sales tables ("marts").

Both are plain chains of left joins onto the member sales lines.  A lookup key
that occurs twice (an adult SKU listed twice, overlapping focus windows, an
order with two delivery cities or ranked for two shoppers) repeats the line,
exactly as the reports built on these tables expect.

Join layout: fixed lookups (calendar, products, SKU lists, cities) are small
and broadcast by Spark's size check; the order-keyed joins (ranks, delivery
cities) share one shuffle on ``order_id``; shopper-month and member
attributes are first resolved on the distinct (shopper, member, fiscal year,
month) keys, which are far fewer than the lines, and joined back in one more
shuffle that spreads a hot reseller account over its months.  Product
lookups come last, so long product names are never shuffled.  Adaptive
execution splits any join partition that is still skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import gender_label, age_in_years, launched_in, yes_no, ytd_label
from tillroll.operators.calendar import attach_fiscal_period
from tillroll.operators.geography import attach_city_segment, attach_delivery_city, delivery_cities
from tillroll.operators.members import members_with_kids
from tillroll.operators.products import attach_product, flag_adult, flag_focus, store_novelty, with_price_tier
from tillroll.operators.sales import member_sales
from tillroll.plans.facts import with_sale_period
from tillroll.operators.lifecycle import flag_prior_year_buyer, with_life_stages
from tillroll.operators.sales import social_member_lines
from tillroll.plans.lifecycle import (
    build_annual_social_members,
    build_marketplace_order_sequence,
    build_shopper_months,
    build_social_order_sequence,
)
from tillroll.plans.member_reports import attach_shopper_months
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.sinks import replace_table
from tillroll.sources.tables import SalesTables

MARKETPLACE_MART_COLUMNS = [
    "shopper_id", "member_id", "sale_date", "sale_year", "sale_month", "paid_at", "order_id",
    "order_rank", "units", "list_amount", "sku_id", "product_line", "sku_name", "adult_flag",
    "focus_flag", "retail_price", "price_tier", "delivery_city", "city_tier", "city_type",
    "period_fy", "period_ytd", "registered_at", "reg_year", "reg_month", "life_stage_fy",
    "life_stage_ytd", "gender", "birthday", "age", "has_kid", "watchlist_flag", "launch_date",
    "novelty_fy", "novelty_ytd",
]

SOCIAL_MART_COLUMNS = [
    "member_id", "sale_date", "sale_year", "sale_month", "order_id", "order_rank", "units",
    "list_amount", "sku_id", "product_line", "sku_name", "adult_flag", "focus_flag",
    "retail_price", "price_tier", "period_ytd", "registered_on", "reg_year", "reg_month",
    "life_stage_fy", "life_stage_ytd", "novelty_ytd",
]


def member_attributes(t: SalesTables, settings: ReportSettings) -> DataFrame:
    """Gender, birthday, age and has_kid per member id, one row per id.

    Ids that only appear among relatives still carry their child flag.
    """
    profile = t.members.select(
        "member_id",
        gender_label("gender_code").alias("gender"),
        "birthday",
        age_in_years("birthday", settings.age_anchor).alias("age"),
    )
    kids = members_with_kids(t.member_relatives, t.members, settings).select(
        F.col("member_id").alias("_kid")
    )
    return profile.join(kids, profile["member_id"] == kids["_kid"], "full_outer").select(
        F.coalesce("member_id", "_kid").alias("member_id"),
        "gender",
        "birthday",
        "age",
        yes_no(F.col("_kid").isNotNull()).alias("has_kid"),
    )


def _join_ranks(df: DataFrame, ranks: DataFrame) -> DataFrame:
    """Join order ranks on the order id alone (an order ranked twice repeats the line)."""
    r = ranks.select(F.col("order_id").alias("_r_order"), "order_rank")
    return df.join(r, df["order_id"] == r["_r_order"], "left").drop("_r_order")


PERSON_KEYS = ["shopper_id", "member_id", "sale_year", "sale_month"]


def _person_month_attributes(t: SalesTables, settings: ReportSettings, lines: DataFrame) -> DataFrame:
    """Shopper-month and member attributes of each distinct (shopper, member,
    fiscal year, fiscal month) of the lines.

    That key set is far smaller than the lines (one row per shopper and month
    of sale), so the shopper- and member-keyed lookups run on it instead of on
    the lines, and a hot shopper is a handful of rows here.
    """
    keys = lines.select(*PERSON_KEYS).distinct()
    own_months = keys.select("shopper_id", "sale_year", "sale_month").distinct()
    months = build_shopper_months(t, settings, with_watchlist=True, months=own_months).select(
        "shopper_id", "sale_year", "sale_month", "registered_at", "reg_year", "reg_month",
        "life_stage_fy", "life_stage_ytd", "watchlist_flag",
    )
    keys = attach_shopper_months(keys, months)
    attrs = member_attributes(t, settings).withColumnRenamed("member_id", "_attr_member")
    keys = keys.join(attrs, keys["member_id"] == attrs["_attr_member"], "left").drop("_attr_member")
    return keys.withColumn("gender", F.coalesce("gender", F.lit("exception"))).withColumn(
        "has_kid", F.coalesce("has_kid", F.lit("n"))
    )


def build_marketplace_member_mart(t: SalesTables, settings: ReportSettings) -> DataFrame:
    """Every qualifying marketplace member line before the cutoff, fully enriched.

    The lines are shuffled twice: once on the order id, shared by the two
    order-keyed lookups (ranks and delivery cities), and once on (shopper,
    member, fiscal month) to take the attributes resolved on those distinct
    keys.  Both spread a hot shopper: over its orders, then over its months.
    Lookups on small fixed tables (products, SKU lists, calendar, cities) are
    broadcast, and the product ones are applied last so long product names
    are never shuffled.
    """
    lines = member_sales(t.order_lines, settings).select(
        "shopper_id", "member_id", "paid_at", "order_id", "units", "list_amount", "sku_id"
    )
    base = with_sale_period(lines, t.fiscal_calendar, settings)
    x = _join_ranks(base, build_marketplace_order_sequence(t, settings))
    x = attach_delivery_city(x, delivery_cities(t.order_headers, settings))
    x = attach_city_segment(x, t.cities, settings)
    people = _person_month_attributes(t, settings, base)
    p = people.select(*[F.col(c).alias(f"_k_{c}") if c in PERSON_KEYS else F.col(c) for c in people.columns])
    cond = None
    for c in PERSON_KEYS:
        part = x[c].eqNullSafe(p[f"_k_{c}"])
        cond = part if cond is None else cond & part
    x = x.join(p, cond, "left")
    x = attach_product(x, t.products, ["product_line", "sku_name", "retail_price", "marketplace_launch"])
    x = flag_focus(flag_adult(x, t.sku_lists), t.sku_lists, "sale_date")
    x = with_price_tier(x, settings)
    x = attach_fiscal_period(x, t.fiscal_calendar, "marketplace_launch", "_launch_year")
    x = x.withColumn("novelty_fy", yes_no(F.col("sale_year") == F.col("_launch_year"))).withColumn(
        "novelty_ytd", launched_in("marketplace_launch", settings.novelty_window)
    ).withColumnRenamed("marketplace_launch", "launch_date")
    return x.select(*MARKETPLACE_MART_COLUMNS)


SOCIAL_LINE_KEYS = ["order_id", "member_id", "sale_year"]


def build_social_member_mart(t: SalesTables, settings: ReportSettings) -> DataFrame:
    """Social member lines of the current window, fully enriched.

    As for the marketplace table, the member-year flag and the order ranks are
    resolved on the distinct (order, member, fiscal year) keys and joined back
    to the lines in one shuffle; product and list lookups are broadcast after
    it.
    """
    lines = social_member_lines(t.social_sales, settings, window_only=True)
    x = attach_fiscal_period(lines, t.fiscal_calendar, "sale_date", "sale_year", "sale_month")
    x = attach_fiscal_period(x, t.fiscal_calendar, "registered_on", "reg_year", "reg_month")
    x = x.withColumn("period_ytd", ytd_label("sale_date", "sale_year", [settings.social_window]))

    keys = x.select(*SOCIAL_LINE_KEYS).distinct()
    keys = flag_prior_year_buyer(keys, build_annual_social_members(t, settings), "member_id", "sale_year")
    keys = _join_ranks(keys, build_social_order_sequence(t, settings))
    k = keys.select(*[F.col(c).alias(f"_k_{c}") if c in SOCIAL_LINE_KEYS else F.col(c) for c in keys.columns])
    cond = None
    for c in SOCIAL_LINE_KEYS:
        part = x[c].eqNullSafe(k[f"_k_{c}"])
        cond = part if cond is None else cond & part
    joined = x.join(k, cond, "left")
    launch_cols = [c for _, c in settings.store_launch_columns]
    joined = attach_product(joined, t.products, ["product_line", "sku_name", "retail_price", *launch_cols])
    joined = flag_focus(flag_adult(joined, t.sku_lists), t.sku_lists, "sale_date")
    joined = with_price_tier(joined, settings)
    joined = joined.withColumn("novelty_ytd", store_novelty("store_id", settings))
    return with_life_stages(joined).select(*SOCIAL_MART_COLUMNS)


def marketplace_member_mart(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """The enriched marketplace member sales table (35 columns), as a DataFrame."""
    return build_marketplace_member_mart(SalesTables(spark, data_dir), settings)


def social_member_mart(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """The enriched social member sales table (22 columns), as a DataFrame."""
    return build_social_member_mart(SalesTables(spark, data_dir), settings)


def rebuild_marketplace_member_mart(
    spark, data_dir, table: str = "marketplace_member_mart", settings: ReportSettings = STANDARD
) -> DataFrame:
    """Replace the stored marketplace mart, partitioned by fiscal year of sale."""
    return replace_table(marketplace_member_mart(spark, data_dir, settings), table, ["sale_year"])


def rebuild_social_member_mart(
    spark, data_dir, table: str = "social_member_mart", settings: ReportSettings = STANDARD
) -> DataFrame:
    """Replace the stored social mart."""
    return replace_table(social_member_mart(spark, data_dir, settings), table)


def stored_member_marts(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Rebuild and store both member marts, then count each stored table by fiscal month.

    The tables are replaced, not appended to, so a second run leaves one copy.  Days
    missing from the calendar form a group without year and month.
    """
    stored = [
        ("marketplace", "shopper_id", rebuild_marketplace_member_mart(spark, data_dir, settings=settings)),
        ("social", "member_id", rebuild_social_member_mart(spark, data_dir, settings=settings)),
    ]
    counts = [
        table.groupBy(F.lit(mart).alias("mart"), "sale_year", "sale_month").agg(
            F.count(F.lit(1)).alias("mart_rows"),
            F.countDistinct("order_id").alias("orders"),
            F.countDistinct(buyer).alias("buyers"),
            F.sum("list_amount").alias("total_sales"),
        )
        for mart, buyer, table in stored
    ]
    return counts[0].unionByName(counts[1])

"""Enriched sales facts: the bases of the product, city and member reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.labels import fy_label, ytd_label
from tillroll.operators.calendar import attach_fiscal_period
from tillroll.operators.geography import (
    attach_city_segment,
    attach_delivery_city,
    delivery_cities,
)
from tillroll.operators.products import attach_product, flag_adult, flag_focus
from tillroll.operators.sales import (
    identified_sales,
    member_history,
    member_sales,
    qualifying_sales,
    social_member_lines,
)
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.tables import SCHEMAS, SalesTables

PRODUCT_FACT_COLUMNS = [
    "shopper_id", "sale_date", "sale_year", "sale_month", "paid_at", "order_id", "units",
    "list_amount", "sku_id", "product_line", "sku_name", "adult_flag", "focus_flag",
    "period_fy", "period_ytd",
]

CITY_FACT_COLUMNS = [
    "delivery_city", "city_type", "list_amount", "sale_date", "period_fy", "period_ytd",
]

ORDER_LINE_COLUMNS = [f.name for f in SCHEMAS["order_lines"].fields]


def with_sale_period(
    lines: DataFrame, calendar: DataFrame, settings: ReportSettings, windows=None
) -> DataFrame:
    """Add ``sale_date``, its fiscal ``sale_year``/``sale_month`` and period labels."""
    if "sale_date" not in lines.columns:
        lines = lines.withColumn("sale_date", F.to_date("paid_at"))
    placed = attach_fiscal_period(lines, calendar, "sale_date", "sale_year", "sale_month")
    return placed.withColumn("period_fy", fy_label("sale_year", settings.fiscal_years)).withColumn(
        "period_ytd",
        ytd_label("sale_date", "sale_year", windows or settings.ytd_windows),
    )


def build_product_sales_fact(
    t: SalesTables,
    settings: ReportSettings,
    order_lines: DataFrame | None = None,
    with_product: bool = True,
) -> DataFrame:
    """Identified marketplace sales with product, list flags and periods.

    A line is repeated once per matching adult-list row and once per matching
    focus window; every repeat counts in the reports built on this fact.
    ``order_lines`` replaces the stored lines (a stream, for example).
    ``with_product=False`` leaves out the product name and line (NULL), for
    callers that only total sales: products are unique on the SKU, so that
    lookup never changes the rows.
    """
    source = t.order_lines if order_lines is None else order_lines
    lines = identified_sales(source, settings)
    fact = with_sale_period(lines, t.fiscal_calendar, settings)
    if with_product:
        fact = attach_product(fact, t.products, ["product_line", "sku_name"])
    else:
        fact = fact.withColumn("product_line", F.lit(None).cast("string")).withColumn(
            "sku_name", F.lit(None).cast("string")
        )
    fact = flag_adult(fact, t.sku_lists)
    fact = flag_focus(fact, t.sku_lists, "sale_date")
    return fact.select(*PRODUCT_FACT_COLUMNS)


def build_city_sales_fact(t: SalesTables, settings: ReportSettings) -> DataFrame:
    """Qualifying marketplace sales (shopper optional) on their delivery cities.

    A line yields one row per distinct delivery city of its order (NULL city
    when the order has no header before the cutoff), then one row per matching
    city segment row, with '4_others' when nothing matches.
    """
    lines = qualifying_sales(t.order_lines, settings).select(
        "order_id", "list_amount", F.to_date("paid_at").alias("sale_date")
    )
    placed = attach_delivery_city(lines, delivery_cities(t.order_headers, settings))
    typed = attach_city_segment(placed, t.cities, settings, with_tier=False)
    fact = with_sale_period(typed, t.fiscal_calendar, settings)
    return fact.select(*CITY_FACT_COLUMNS)


def product_sales_fact(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD
) -> DataFrame:
    """Identified marketplace sales lines with product attributes, adult and
    focus flags and fiscal and year-to-date period labels."""
    return build_product_sales_fact(SalesTables(spark, data_dir), settings)


def city_sales_fact(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD
) -> DataFrame:
    """All qualifying marketplace sales lines placed on delivery city, city
    type and period labels."""
    return build_city_sales_fact(SalesTables(spark, data_dir), settings)


def qualified_member_lines(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD
) -> DataFrame:
    """Marketplace member lines the member mart reports on, all 16 columns."""
    return member_sales(SalesTables(spark, data_dir).order_lines, settings).select(
        *ORDER_LINE_COLUMNS
    )


def member_history_lines(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD
) -> DataFrame:
    """Marketplace member purchase history (plain gift flag), all 16 columns."""
    return member_history(SalesTables(spark, data_dir).order_lines, settings).select(
        *ORDER_LINE_COLUMNS
    )


def social_member_window_lines(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD
) -> DataFrame:
    """Social member lines of the current year-to-date window, all 9 columns."""
    t = SalesTables(spark, data_dir)
    return social_member_lines(t.social_sales, settings, window_only=True)


def period_labels_by_day(
    spark: SparkSession, data_dir: str, settings: ReportSettings = STANDARD
) -> DataFrame:
    """Fiscal year, month and period labels of every calendar day, both channels."""
    cal = SalesTables(spark, data_dir).fiscal_calendar
    return cal.select(
        "cal_date",
        "fiscal_year",
        "fiscal_month",
        fy_label("fiscal_year", settings.fiscal_years).alias("period_fy"),
        ytd_label("cal_date", "fiscal_year", settings.ytd_windows).alias("period_ytd"),
        ytd_label("cal_date", "fiscal_year", [settings.social_window]).alias(
            "social_period_ytd"
        ),
    )

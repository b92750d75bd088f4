"""City sales reports over the city sales fact, and the city lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.geography import OTHER_TYPE, attach_city_segment, delivery_cities
from tillroll.operators.names import match_names
from tillroll.operators.reports import ReportSpec, many_reports, sales_by
from tillroll.plans.facts import build_city_sales_fact
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.sinks import replace_table
from tillroll.sources.tables import SalesTables


def _fact(spark: SparkSession, data_dir: str, settings: ReportSettings) -> DataFrame:
    return build_city_sales_fact(SalesTables(spark, data_dir), settings)


def _mapped():
    """Rows whose city has a marketing type of its own."""
    return F.col("city_type") != F.lit(OTHER_TYPE)


def sales_fy_by_city_type(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Full fiscal year marketplace sales by marketing city type."""
    return sales_by(_fact(spark, data_dir, settings), "period_fy", settings.fy_periods, ["city_type"])


def sales_ytd_by_city_type(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Year-to-date marketplace sales by marketing city type."""
    return sales_by(_fact(spark, data_dir, settings), "period_ytd", settings.ytd_periods, ["city_type"])


def sales_fy_by_city(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Full fiscal year sales per mapped delivery city, with its city type."""
    return sales_by(
        _fact(spark, data_dir, settings), "period_fy", settings.fy_periods,
        ["city_type", "delivery_city"], where=_mapped(),
    )


def sales_ytd_by_city(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Year-to-date sales per mapped delivery city, with its city type."""
    return sales_by(
        _fact(spark, data_dir, settings), "period_ytd", settings.ytd_periods,
        ["city_type", "delivery_city"], where=_mapped(),
    )


def city_report_specs(settings: ReportSettings) -> list[ReportSpec]:
    fy, ytd = settings.fy_periods, settings.ytd_periods
    return [
        ReportSpec("fy_by_city_type", "period_fy", fy, ("city_type",)),
        ReportSpec("ytd_by_city_type", "period_ytd", ytd, ("city_type",)),
        ReportSpec("fy_by_city", "period_fy", fy, ("city_type", "delivery_city"), _mapped()),
        ReportSpec("ytd_by_city", "period_ytd", ytd, ("city_type", "delivery_city"), _mapped()),
    ]


def build_city_reports(fact: DataFrame, settings: ReportSettings) -> DataFrame:
    """All four city reports from one pass over the fact."""
    return many_reports(fact, city_report_specs(settings), ["city_type", "delivery_city"]).select(
        "report", "period", "city_type", "delivery_city", "total_sales"
    )


def city_sales_reports(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = STANDARD,
    table: str = "city_sales_reports",
) -> DataFrame:
    """Run the four city reports from one fact in a single job and replace the
    table ``table`` with their rows; returns the stored table."""
    return replace_table(build_city_reports(_fact(spark, data_dir, settings), settings), table)


def order_delivery_cities(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Distinct (order, delivery city) pairs from headers paid before the cutoff."""
    return delivery_cities(SalesTables(spark, data_dir).order_headers, settings)


def city_segments(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Tier and marketing type of every delivery city seen in headers."""
    t = SalesTables(spark, data_dir)
    seen = delivery_cities(t.order_headers, settings).select("delivery_city").distinct()
    return attach_city_segment(seen, t.cities, settings).select(
        "delivery_city", "city_tier", "city_type"
    )


def city_name_matches(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Delivery cities that are on no list, with the listed city each most likely means.

    An ambiguous name is not guessed: ``matched_city`` is null unless exactly one listed
    city is nearest.  Orders of the matched names would else get the default tier and type.
    """
    t = SalesTables(spark, data_dir)
    listed = t.cities.select("city")
    seen = delivery_cities(t.order_headers, settings).where(F.col("delivery_city").isNotNull())
    unlisted = (
        seen.groupBy("delivery_city").agg(F.count("order_id").alias("orders"))
        .join(listed, F.col("delivery_city") == F.col("city"), "left_anti")
    )
    found = match_names(unlisted, listed, "delivery_city", "city")
    return unlisted.join(found, "delivery_city", "left").select(
        "delivery_city", "orders", "distance", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.col("matched").alias("matched_city"),
    )

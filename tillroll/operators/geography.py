"""Delivery cities, city tiers and marketing city types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import before_day
from tillroll.settings import ReportSettings

OTHER_TIER = "Tier 4+"
OTHER_TYPE = "4_others"


def delivery_cities(headers: DataFrame, settings: ReportSettings) -> DataFrame:
    """Distinct (order, city) pairs of headers paid before the cutoff.

    A NULL city is one value of its own; text is compared as is, so a
    trailing space makes another city.  An order whose headers name two cities
    yields two rows.  Partial aggregation removes header repeats before the
    shuffle.
    """
    return (
        headers.where(before_day("paid_at", settings.cutoff))
        .select("order_id", F.col("city").alias("delivery_city"))
        .distinct()
    )


def attach_delivery_city(df: DataFrame, cities_by_order: DataFrame) -> DataFrame:
    """Left join the delivery cities of each line's order (one row per city)."""
    dc = cities_by_order.select(F.col("order_id").alias("_dc_order"), "delivery_city")
    return df.join(dc, df["order_id"] == dc["_dc_order"], "left").drop("_dc_order")


def attach_city_segment(
    df: DataFrame,
    cities: DataFrame,
    settings: ReportSettings,
    city_col: str = "delivery_city",
    with_tier: bool = True,
    with_type: bool = True,
) -> DataFrame:
    """Add the city tier and marketing city type of ``city_col``.

    One row per matching ``cities`` row (a city listed twice repeats the
    line).  Tiers other than the named ones, including unmatched cities, are
    'Tier 4+'; a missing or NULL type is '4_others'.
    """
    seg = cities.select(
        F.col("city").alias("_seg_city"),
        F.col("city_tier").alias("_seg_tier"),
        F.col("city_type").alias("_seg_type"),
    )
    joined = df.join(seg, df[city_col] == seg["_seg_city"], "left")
    if with_tier:
        joined = joined.withColumn(
            "city_tier",
            F.when(
                F.col("_seg_tier").isin(*settings.named_city_tiers), F.col("_seg_tier")
            ).otherwise(F.lit(OTHER_TIER)),
        )
    if with_type:
        joined = joined.withColumn(
            "city_type", F.coalesce(F.col("_seg_type"), F.lit(OTHER_TYPE))
        )
    return joined.drop("_seg_city", "_seg_tier", "_seg_type")

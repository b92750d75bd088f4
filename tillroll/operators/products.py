"""Product attributes, curated SKU lists, price tiers and novelty flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import launched_in, price_tier, yes_no
from tillroll.settings import ReportSettings


def attach_product(df: DataFrame, products: DataFrame, columns: list[str]) -> DataFrame:
    """Left join product columns on ``sku_id``; a SKU missing from products gets NULLs.

    ``products`` is unique on ``sku_id``, so rows are never repeated.
    """
    prod = products.select(F.col("sku_id").alias("_p_sku"), *columns)
    return df.join(prod, df["sku_id"] == prod["_p_sku"], "left").drop("_p_sku")


def adult_list(sku_lists: DataFrame) -> DataFrame:
    """SKU codes (as listed text) of the adult-audience list, repeats kept."""
    return sku_lists.where(F.col("list_name") == F.lit("adult")).select(
        F.col("sku_id").alias("_adult_sku")
    )


def focus_windows(sku_lists: DataFrame) -> DataFrame:
    """Focus-list windows: listed SKU text with inclusive start and end days."""
    return sku_lists.where(F.col("list_name") == F.lit("focus")).select(
        F.col("sku_id").alias("_focus_sku"),
        F.col("start_date").alias("_focus_start"),
        F.col("end_date").alias("_focus_end"),
    )


def flag_adult(df: DataFrame, sku_lists: DataFrame, flag_col: str = "adult_flag") -> DataFrame:
    """Add 'y'/'n' for SKUs on the adult-audience list.

    The list holds SKU codes as text, so the line's ``sku_id`` is compared as
    its decimal text: a code with a space or leading zero matches nothing.  A
    SKU listed twice repeats the line, once per list row.
    """
    lst = adult_list(sku_lists)
    joined = df.join(lst, df["sku_id"].cast("string") == lst["_adult_sku"], "left")
    return joined.withColumn(flag_col, yes_no(F.col("_adult_sku").isNotNull())).drop(
        "_adult_sku"
    )


def flag_focus(
    df: DataFrame, sku_lists: DataFrame, date_col: str, flag_col: str = "focus_flag"
) -> DataFrame:
    """Add 'y'/'n' for lines sold while the SKU was on the focus list.

    A window includes both its start and end day; a NULL bound never matches.
    A sale inside two overlapping windows of its SKU is repeated, once per
    window.  The list is small and fixed, so this is a broadcast hash join on
    the SKU text with the date range as a residual condition.
    """
    win = focus_windows(sku_lists)
    cond = (
        (df["sku_id"].cast("string") == win["_focus_sku"])
        & (win["_focus_start"] <= df[date_col])
        & (win["_focus_end"] >= df[date_col])
    )
    joined = df.join(win, cond, "left")
    return joined.withColumn(flag_col, yes_no(F.col("_focus_sku").isNotNull())).drop(
        "_focus_sku", "_focus_start", "_focus_end"
    )


def with_price_tier(
    df: DataFrame,
    settings: ReportSettings,
    price_col: str = "retail_price",
    adult_col: str = "adult_flag",
    tier_col: str = "price_tier",
) -> DataFrame:
    """Add the retail price tier by the audience's own price bands."""
    return df.withColumn(
        tier_col,
        price_tier(price_col, adult_col, settings.adult_price_bands, settings.other_price_bands),
    )


def sku_price_tiers(products: DataFrame, sku_lists: DataFrame, settings: ReportSettings) -> DataFrame:
    """Each product's adult flag and price tier; a SKU listed twice gives two rows."""
    flagged = flag_adult(products.select("sku_id", "retail_price"), sku_lists)
    return with_price_tier(flagged, settings).select(
        "sku_id", "retail_price", "adult_flag", "price_tier"
    )


def sku_novelty(products: DataFrame, settings: ReportSettings) -> DataFrame:
    """Whether each product is new in the 2024 YTD window, per selling place.

    The launch date alone decides; the sale date plays no part.
    """
    w = settings.novelty_window
    launch = dict(settings.store_launch_columns)
    return products.select(
        "sku_id",
        launched_in("marketplace_launch", w).alias("novelty_marketplace"),
        launched_in(launch["brand"], w).alias("novelty_brand_store"),
        launched_in(launch["family"], w).alias("novelty_family_store"),
    )


def store_novelty(store_col: str, settings: ReportSettings):
    """'y' when the selling store's own launch date is in the novelty window.

    Only stores named exactly in the settings have a launch column; any other
    store (including NULL or a padded name) is never new.
    """
    expr = None
    for store, launch_col in settings.store_launch_columns:
        cond = (F.col(store_col) == F.lit(store)) & (
            launched_in(launch_col, settings.novelty_window) == F.lit("y")
        )
        expr = F.when(cond, F.lit("y")) if expr is None else expr.when(cond, F.lit("y"))
    return expr.otherwise(F.lit("n"))

"""Which order lines count as sales.

Reports use several populations that differ in small ways (which gift flag is
tested, whether a shopper or member is required, which channel).  They are
kept apart on purpose: merging them changes totals.  Every test is strict, so
a NULL in a tested column drops the line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import before_day
from tillroll.settings import ReportSettings


def sale_line_filter(
    settings: ReportSettings,
    *,
    channel: str | None,
    gift_column: str = "is_gift_by_value",
    identified: bool = False,
    members_only: bool = False,
) -> Column:
    """Predicate for a qualifying sales line.

    Delivered ('Y' exactly), not a gift by ``gift_column`` ('N' exactly), paid
    at or above the price floor, positive list price and paid before the
    cutoff day.  ``channel`` None keeps every channel.
    """
    tests = [
        F.col("is_delivered") == F.lit("Y"),
        F.col(gift_column) == F.lit("N"),
        F.col("paid_price") >= F.lit(settings.price_floor),
        F.col("list_price") > F.lit(0),
        before_day("paid_at", settings.cutoff),
    ]
    if channel is not None:
        tests.insert(0, F.col("channel") == F.lit(channel))
    if identified:
        tests.append(F.col("shopper_id").isNotNull())
    if members_only:
        tests.append(F.col("is_member") == F.lit(1))
    return reduce(lambda a, b: a & b, tests)


def qualifying_sales(lines: DataFrame, settings: ReportSettings) -> DataFrame:
    """Marketplace sales lines with or without a shopper (the city reports)."""
    return lines.where(sale_line_filter(settings, channel=settings.marketplace))


def identified_sales(lines: DataFrame, settings: ReportSettings) -> DataFrame:
    """Marketplace sales lines with a known shopper (the product reports)."""
    return lines.where(
        sale_line_filter(settings, channel=settings.marketplace, identified=True)
    )


def member_sales(lines: DataFrame, settings: ReportSettings) -> DataFrame:
    """Marketplace member lines that the member mart reports on.

    Gifts are judged by the price-based flag ``is_gift_by_value``.
    """
    return lines.where(
        sale_line_filter(
            settings, channel=settings.marketplace, identified=True, members_only=True
        )
    )


def member_history(lines: DataFrame, settings: ReportSettings) -> DataFrame:
    """Marketplace member purchase history for order ranks and annual buyers.

    Gifts are judged by the plain flag ``is_gift``, so a line can be in the
    history but not in :func:`member_sales`, and the reverse.
    """
    return lines.where(
        sale_line_filter(
            settings,
            channel=settings.marketplace,
            gift_column="is_gift",
            identified=True,
            members_only=True,
        )
    )


def all_channel_sales(lines: DataFrame, settings: ReportSettings) -> DataFrame:
    """Qualifying lines of every channel, to size channels against each other."""
    return lines.where(sale_line_filter(settings, channel=None))


def social_member_lines(
    social_sales: DataFrame, settings: ReportSettings, window_only: bool = True
) -> DataFrame:
    """Member-attributed social lines before the cutoff.

    With ``window_only`` the lines are further limited to the social
    year-to-date window; without it they form the whole purchase history used
    for ranks and annual buyers.  No delivery, gift or price test applies.
    """
    start, end = settings.social_window
    cond = (
        (F.col("is_member") == F.lit(1))
        & F.col("member_id").isNotNull()
        & (F.col("sale_date") < F.lit(settings.cutoff))
    )
    if window_only:
        cond = cond & (F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end))
    return social_sales.where(cond)

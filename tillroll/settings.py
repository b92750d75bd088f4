"""Report settings: the dates, thresholds and labels every query shares.

The values describe the February 2024 sales review: sales are counted up to
(not including) 2024-02-21, full fiscal years 2022 and 2023 are compared, and
the year-to-date windows cover the start of fiscal 2023 and fiscal 2024.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

DateWindow = tuple[date, date]


@dataclass(frozen=True)
class ReportSettings:
    """Frozen settings; derive a variant with ``dataclasses.replace``.

    Every window is half-open: ``[start, end)``.
    """

    # Sales paid on or after this day are not counted (exclusive upper bound).
    cutoff: date = date(2024, 2, 21)
    # Fiscal years reported as full years.
    fiscal_years: tuple[int, ...] = (2022, 2023)
    # Year-to-date windows of the marketplace reports.
    ytd_windows: tuple[DateWindow, ...] = (
        (date(2023, 1, 2), date(2023, 2, 22)),
        (date(2024, 1, 1), date(2024, 2, 21)),
    )
    # Year-to-date window of the social-channel mart (its output rows too).
    social_window: DateWindow = (date(2024, 1, 1), date(2024, 2, 21))
    # A product launched inside this window counts as new in the 2024 YTD period.
    novelty_window: DateWindow = (date(2023, 12, 25), date(2024, 2, 21))
    # Ages are whole 365-day years up to this day.
    age_anchor: date = date(2024, 1, 28)
    # Lines paid below this unit price are not counted as sales.
    price_floor: Decimal = Decimal(59)
    # Retail price bands: (low/mid split, mid/high split); a boundary is the higher tier.
    adult_price_bands: tuple[int, int] = (499, 1600)
    other_price_bands: tuple[int, int] = (399, 1000)
    # City tiers reported by name; every other tier is grouped as "Tier 4+".
    named_city_tiers: tuple[str, ...] = ("Tier 1", "Tier 2", "Tier 3")
    # Members count as parents by their own mark only if they joined before this day;
    # None means the current date.
    member_run_date: date | None = None
    # Social payments count if made before this day; None means the current date.  The
    # review pins it to the cutoff so that reruns reproduce.
    payment_run_date: date | None = date(2024, 2, 21)
    # Channel names in the order feeds.
    marketplace: str = "marketplace"
    social: str = "social"
    # Binding id type that identifies a marketplace shopper account.
    shopper_id_type: str = "shopper"
    # Social stores and the product launch column that applies to each.
    store_launch_columns: tuple[tuple[str, str], ...] = (
        ("brand", "brand_store_launch"),
        ("family", "family_store_launch"),
    )
    # Number of SKUs in the top-sellers report.
    top_skus: int = 10

    @property
    def fy_periods(self) -> tuple[str, ...]:
        return tuple(f"{y}_fy" for y in self.fiscal_years)

    @property
    def ytd_periods(self) -> tuple[str, ...]:
        return tuple(f"{start.year}_ytd" for start, _ in self.ytd_windows)

    @property
    def social_ytd_periods(self) -> tuple[str, ...]:
        return (f"{self.social_window[0].year}_ytd",)


STANDARD = ReportSettings()

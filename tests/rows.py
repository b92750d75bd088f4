"""Builders for small literal input rows.  All values are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from tillroll.sources.tables import SCHEMAS


def _row(table: str, defaults: dict, overrides: dict) -> tuple:
    values = {**defaults, **overrides}
    return tuple(values.get(f.name) for f in SCHEMAS[table].fields)


def line(**kw) -> tuple:
    """A qualifying marketplace member line, changed by ``kw``."""
    return _row("order_lines", dict(
        order_id=1, platform_order_id="1000001", shopper_id="s1", member_id=1, is_member=1,
        channel="marketplace", paid_at=datetime(2023, 3, 1, 10), sku_id=10, units=1,
        list_amount=Decimal("100.00"), paid_price=Decimal("80.00"), list_price=Decimal("100.00"),
        is_delivered="Y", is_gift="N", is_gift_by_value="N", updated_at=datetime(2023, 3, 1, 11),
    ), kw)


def b2b(**kw) -> tuple:
    return _row("b2b_order_lines", dict(
        order_id=1, paid_at=datetime(2024, 1, 5, 10), channel="social", is_delivered="Y",
        is_gift="N", sku_id=10, units=1,
    ), kw)


def social(**kw) -> tuple:
    return _row("social_sales", dict(
        member_id=1, sale_date=date(2024, 1, 10), order_id=1, sku_id=10, units=1,
        list_amount=Decimal("50.00"), is_member=1, registered_on=date(2023, 6, 1), store_id="brand",
    ), kw)


def product(**kw) -> tuple:
    return _row("products", dict(
        sku_id=10, product_line="Harbor", sku_name="Harbor set", retail_price=Decimal("500.00"),
        marketplace_launch=date(2022, 5, 1), brand_store_launch=date(2022, 5, 1),
        family_store_launch=date(2022, 5, 1),
    ), kw)


def binding(shopper: str, bound_at: datetime, id_type: str = "shopper", channel: str = "marketplace") -> tuple:
    return _row("member_bindings", dict(id_value=shopper, id_type=id_type, channel=channel, bound_at=bound_at), {})


def member(**kw) -> tuple:
    return _row("members", dict(
        member_id=1, gender_code=1, birthday=date(1990, 1, 1), has_kid=0, joined_at=datetime(2020, 1, 1),
    ), kw)


def fiscal_calendar(start=date(2020, 12, 28), end=date(2025, 12, 28), skip=()) -> list[tuple]:
    """ISO week-years with a 4-4-5 month pattern, week 53 in month 12."""
    rows = []
    d = start
    while d <= end:
        if d not in skip:
            iso = d.isocalendar()
            week = iso[1]
            month = min(12, (week - 1) // 13 * 3 + min(2, (week - 1) % 13 // 4) + 1)
            rows.append((d, iso[0], month, week))
        d += timedelta(days=1)
    return rows

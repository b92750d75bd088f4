"""List prices over time, worked by hand on made-up lines."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tests.rows import line
from tillroll.plans.prices import list_price_changes


def test_prices_by_hand(spark, table_dir):
    """Day 3 is a tie, which the higher price wins; day 9 returns to the first price."""
    seen = [(1, 100), (2, 100), (2, 100), (2, 90), (3, 90), (3, 120), (7, 120), (9, 100)]
    rows = [line(sku_id=5, paid_at=datetime(2024, 3, d, 23, 59), list_price=Decimal(p)) for d, p in seen]
    ignored = [
        line(sku_id=5, list_price=Decimal(7), paid_at=None),
        line(sku_id=5, list_price=Decimal(0)),
        line(sku_id=5, list_price=Decimal(7), channel="social"),
    ]
    gift = line(sku_id=6, is_delivered=None, is_gift="Y", list_price=Decimal(3))
    found = list_price_changes(spark, table_dir(order_lines=[*rows, *ignored, gift])).orderBy("sku_id", "valid_from")
    assert [tuple(r) for r in found.collect()] == [
        (5, date(2024, 3, 1), date(2024, 3, 2), 100, None),
        (5, date(2024, 3, 3), date(2024, 3, 8), 120, 100),
        (5, date(2024, 3, 9), None, 100, 120),
        (6, date(2023, 3, 1), None, 3, None),
    ]
    assert list_price_changes(spark, table_dir()).count() == 0

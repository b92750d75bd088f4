"""Unusual days among made-up daily sales."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.rows import line
from tillroll.plans.sales_days import unusual_sales_days


def test_planted_days(spark, table_dir):
    """A peak, a lost day, and an event that comes back on the same date a year later."""
    peak, lost, event = date(2023, 3, 8), date(2023, 6, 1), (date(2022, 11, 11), date(2023, 11, 11))
    rows = []
    for i in range(600):
        day = date(2022, 6, 1) + timedelta(days=i)
        amount = 100 + i * 7 % 11 + 900 * (day == peak or day in event)
        if day != lost:
            rows.append(line(paid_at=datetime(day.year, day.month, day.day, 9), list_amount=Decimal(amount), shopper_id=None))
    found = {r.day: r for r in unusual_sales_days(spark, table_dir(order_lines=rows)).collect()}
    assert len(found) == 600
    assert {d: r.status for d, r in found.items() if r.status != "normal"} == {
        peak: "unusual", lost: "missing", event[0]: "yearly", event[1]: "yearly",
    }
    assert found[lost].sales == 0 and unusual_sales_days(spark, table_dir()).count() == 0

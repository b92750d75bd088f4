"""Registration cohorts, worked by hand on made-up rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tests.rows import binding, fiscal_calendar, line
from tillroll.plans.lifecycle import registration_cohort_retention


def test_cohort_by_hand(spark, table_dir):
    """Three register in January 2023; ``a`` buys in months 0 and 1, ``b`` in 1, ``c`` only before."""
    data = table_dir(
        fiscal_calendar=fiscal_calendar(),
        member_bindings=[binding(s, datetime(2023, 1, 10)) for s in "abc"],
        order_lines=[
            line(shopper_id=s, paid_at=day, list_amount=Decimal(10))
            for s, day in [
                ("a", datetime(2023, 1, 12)), ("a", datetime(2023, 2, 8)), ("a", datetime(2023, 2, 8)),
                ("b", datetime(2023, 2, 9)), ("c", datetime(2022, 12, 1)), ("x", datetime(2023, 2, 9)),
            ]
        ],
    )
    found = registration_cohort_retention(spark, data).orderBy("months_since").collect()
    assert [tuple(r) for r in found] == [(2023, 1, 0, 3, 1, 1 / 3, 10), (2023, 1, 1, 3, 2, 2 / 3, 30)]

"""DuckDB SQL for the fact queries in :mod:`tillroll.plans.facts`."""

from tillroll.plans.base_sql import (
    CITY_SALES_FACT,
    HISTORY_LINES,
    MEMBER_LINES,
    PRODUCT_SALES_FACT,
    SOCIAL_WINDOW_LINES,
    fy_label,
    ytd_label,
)

QUALIFIED_MEMBER_LINES = MEMBER_LINES
MEMBER_HISTORY_LINES = HISTORY_LINES
SOCIAL_MEMBER_WINDOW_LINES = SOCIAL_WINDOW_LINES

PERIOD_LABELS_BY_DAY = f"""
SELECT cal_date, fiscal_year, fiscal_month,
       {fy_label('fiscal_year')} AS period_fy,
       {ytd_label('cal_date', 'fiscal_year')} AS period_ytd,
       CASE WHEN cal_date >= DATE '2024-01-01' AND cal_date < DATE '2024-02-21'
            THEN CAST(fiscal_year AS VARCHAR) || '_ytd' ELSE 'exception' END AS social_period_ytd
FROM fiscal_calendar
"""

__all__ = [
    "CITY_SALES_FACT",
    "MEMBER_HISTORY_LINES",
    "PERIOD_LABELS_BY_DAY",
    "PRODUCT_SALES_FACT",
    "QUALIFIED_MEMBER_LINES",
    "SOCIAL_MEMBER_WINDOW_LINES",
]

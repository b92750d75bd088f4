"""DuckDB SQL for :mod:`tillroll.plans.city_reports`."""

from tillroll.plans.base_sql import CITY_SALES_FACT, DELIVERY_CITIES

FY = "('2022_fy', '2023_fy')"
YTD = "('2023_ytd', '2024_ytd')"


def _report(period: str, periods: str, dims: list[str], mapped_only: bool) -> str:
    keys = ", ".join([period, *dims])
    extra = " AND city_type <> '4_others'" if mapped_only else ""
    return (
        f"SELECT {keys}, SUM(list_amount) AS total_sales FROM ({CITY_SALES_FACT}) fact "
        f"WHERE {period} IN {periods}{extra} GROUP BY {keys} "
        f"ORDER BY " + ", ".join(f"{k} NULLS LAST" for k in [period, *dims])
    )


SALES_FY_BY_CITY_TYPE = _report("period_fy", FY, ["city_type"], False)
SALES_YTD_BY_CITY_TYPE = _report("period_ytd", YTD, ["city_type"], False)
SALES_FY_BY_CITY = _report("period_fy", FY, ["city_type", "delivery_city"], True)
SALES_YTD_BY_CITY = _report("period_ytd", YTD, ["city_type", "delivery_city"], True)

CITY_SALES_REPORTS = f"""
WITH fact AS ({CITY_SALES_FACT})
SELECT 'fy_by_city_type' AS report, period_fy AS period, city_type, CAST(NULL AS VARCHAR) AS delivery_city,
       SUM(list_amount) AS total_sales FROM fact WHERE period_fy IN {FY} GROUP BY period_fy, city_type
UNION ALL
SELECT 'ytd_by_city_type', period_ytd, city_type, CAST(NULL AS VARCHAR), SUM(list_amount)
FROM fact WHERE period_ytd IN {YTD} GROUP BY period_ytd, city_type
UNION ALL
SELECT 'fy_by_city', period_fy, city_type, delivery_city, SUM(list_amount)
FROM fact WHERE period_fy IN {FY} AND city_type <> '4_others' GROUP BY period_fy, city_type, delivery_city
UNION ALL
SELECT 'ytd_by_city', period_ytd, city_type, delivery_city, SUM(list_amount)
FROM fact WHERE period_ytd IN {YTD} AND city_type <> '4_others' GROUP BY period_ytd, city_type, delivery_city
"""

ORDER_DELIVERY_CITIES = DELIVERY_CITIES

CITY_SEGMENTS = f"""
SELECT d.delivery_city,
       CASE WHEN c.city_tier IN ('Tier 1', 'Tier 2', 'Tier 3') THEN c.city_tier ELSE 'Tier 4+' END
         AS city_tier,
       COALESCE(c.city_type, '4_others') AS city_type
FROM (SELECT DISTINCT delivery_city FROM ({DELIVERY_CITIES}) x) d
LEFT JOIN cities c ON c.city = d.delivery_city
"""

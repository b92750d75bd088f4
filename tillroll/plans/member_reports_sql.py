"""DuckDB SQL for :mod:`tillroll.plans.member_reports`."""

from tillroll.plans.base_sql import (
    DELIVERY_CITIES,
    MEMBER_LINES_WITH_PERIOD,
    MEMBERS_WITH_KIDS,
    SHOPPER_MONTHS,
    WATCHLISTED_SHOPPERS,
    price_tier,
)

_FY_LINES = f"SELECT *, CAST(sale_year AS VARCHAR) || '_fy' AS period_fy FROM ({MEMBER_LINES_WITH_PERIOD}) z WHERE sale_year IN (2022, 2023)"

_STAGE_JOIN = (
    f"LEFT JOIN ({SHOPPER_MONTHS}) s ON s.shopper_id = ml.shopper_id "
    "AND s.sale_year IS NOT DISTINCT FROM ml.sale_year AND s.sale_month IS NOT DISTINCT FROM ml.sale_month"
)

MEMBER_SALES_BY_LIFE_STAGE_FY = f"""
SELECT ml.period_fy, s.life_stage_fy, SUM(ml.list_amount) AS total_sales,
       COUNT(DISTINCT ml.shopper_id) AS shoppers
FROM ({_FY_LINES}) ml {_STAGE_JOIN}
GROUP BY 1, 2 ORDER BY 1, 2
"""

MEMBER_SALES_BY_LIFE_STAGE_YTD = f"""
SELECT CAST(ml.sale_year AS VARCHAR) || '_ytd' AS period_ytd, s.life_stage_ytd,
       SUM(ml.list_amount) AS total_sales, COUNT(DISTINCT ml.shopper_id) AS shoppers
FROM ({MEMBER_LINES_WITH_PERIOD}) ml {_STAGE_JOIN}
WHERE ml.sale_year IS NOT NULL
  AND ((ml.sale_date >= DATE '2023-01-02' AND ml.sale_date < DATE '2023-02-22')
    OR (ml.sale_date >= DATE '2024-01-01' AND ml.sale_date < DATE '2024-02-21'))
GROUP BY 1, 2 ORDER BY 1, 2
"""

MEMBER_SALES_BY_PRICE_TIER = f"""
SELECT ml.period_fy, CASE WHEN a.sku_id IS NOT NULL THEN 'y' ELSE 'n' END AS adult_flag,
       {price_tier('p.retail_price', 'a.sku_id IS NOT NULL')} AS price_tier,
       SUM(ml.list_amount) AS total_sales
FROM ({_FY_LINES}) ml
LEFT JOIN products p ON p.sku_id = ml.sku_id
LEFT JOIN (SELECT sku_id FROM sku_lists WHERE list_name = 'adult') a ON a.sku_id = CAST(ml.sku_id AS VARCHAR)
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

MEMBER_SALES_BY_CITY_TIER = f"""
SELECT ml.period_fy,
       CASE WHEN c.city_tier IN ('Tier 1', 'Tier 2', 'Tier 3') THEN c.city_tier ELSE 'Tier 4+' END AS city_tier,
       SUM(ml.list_amount) AS total_sales
FROM ({_FY_LINES}) ml
LEFT JOIN ({DELIVERY_CITIES}) dc ON dc.order_id = ml.order_id
LEFT JOIN cities c ON c.city = dc.delivery_city
GROUP BY 1, 2 ORDER BY 1, 2
"""

MEMBER_SALES_BY_GENDER = f"""
SELECT ml.period_fy,
       CASE m.gender_code WHEN 1 THEN 'm' WHEN 2 THEN 'f' WHEN 0 THEN 'u' ELSE 'exception' END AS gender,
       SUM(ml.list_amount) AS total_sales, COUNT(DISTINCT ml.member_id) AS members
FROM ({_FY_LINES}) ml LEFT JOIN members m ON m.member_id = ml.member_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

WATCHLIST_SALES_SHARE = f"""
SELECT ml.period_fy, CASE WHEN w.shopper_id IS NOT NULL THEN 'y' ELSE 'n' END AS watchlist_flag,
       SUM(ml.list_amount) AS total_sales, COUNT(DISTINCT ml.shopper_id) AS shoppers, COUNT(*) AS lines
FROM ({_FY_LINES}) ml LEFT JOIN ({WATCHLISTED_SHOPPERS}) w ON w.shopper_id = ml.shopper_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

NOVELTY_SALES_YTD = f"""
SELECT CASE WHEN p.marketplace_launch >= DATE '2023-12-25' AND p.marketplace_launch < DATE '2024-02-21'
            THEN 'y' ELSE 'n' END AS novelty_ytd,
       SUM(ml.list_amount) AS total_sales, COUNT(DISTINCT ml.sku_id) AS skus
FROM ({MEMBER_LINES_WITH_PERIOD}) ml LEFT JOIN products p ON p.sku_id = ml.sku_id
WHERE ml.sale_year IS NOT NULL AND ml.sale_date >= DATE '2024-01-01' AND ml.sale_date < DATE '2024-02-21'
GROUP BY 1 ORDER BY 1
"""

KID_HOUSEHOLD_SALES = f"""
SELECT ml.period_fy, CASE WHEN k.member_id IS NOT NULL THEN 'y' ELSE 'n' END AS has_kid,
       SUM(ml.list_amount) AS total_sales, COUNT(DISTINCT ml.member_id) AS members
FROM ({_FY_LINES}) ml LEFT JOIN ({MEMBERS_WITH_KIDS}) k ON k.member_id = ml.member_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

MEMBER_SALES_YTD_BY_PRICE_TIER = f"""
SELECT CAST(ml.sale_year AS VARCHAR) || '_ytd' AS period_ytd,
       CASE WHEN a.sku_id IS NOT NULL THEN 'y' ELSE 'n' END AS adult_flag,
       {price_tier('p.retail_price', 'a.sku_id IS NOT NULL')} AS price_tier,
       SUM(ml.list_amount) AS total_sales
FROM ({MEMBER_LINES_WITH_PERIOD}) ml
LEFT JOIN products p ON p.sku_id = ml.sku_id
LEFT JOIN (SELECT sku_id FROM sku_lists WHERE list_name = 'adult') a ON a.sku_id = CAST(ml.sku_id AS VARCHAR)
WHERE ml.sale_year IS NOT NULL
  AND ((ml.sale_date >= DATE '2023-01-02' AND ml.sale_date < DATE '2023-02-22')
    OR (ml.sale_date >= DATE '2024-01-01' AND ml.sale_date < DATE '2024-02-21'))
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

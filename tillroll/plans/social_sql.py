"""DuckDB SQL for :mod:`tillroll.plans.social`."""

from tillroll.plans.base_sql import ANNUAL_SOCIAL_MEMBERS, PRODUCT_SALES_FACT, SOCIAL_WINDOW_LINES, life_stages

_BY_LINE = f"""
SELECT p.product_line, SUM(w.list_amount) AS total_sales, COUNT(DISTINCT w.member_id) AS members
FROM ({SOCIAL_WINDOW_LINES}) w
JOIN fiscal_calendar c ON c.cal_date = w.sale_date
LEFT JOIN products p ON p.sku_id = w.sku_id
GROUP BY p.product_line
"""

SOCIAL_SALES_YTD_BY_LINE = _BY_LINE + " ORDER BY 1 NULLS LAST"

SOCIAL_SALES_YTD_BY_STORE = f"""
SELECT w.store_id,
       CASE WHEN w.store_id = 'brand' AND p.brand_store_launch >= DATE '2023-12-25'
                 AND p.brand_store_launch < DATE '2024-02-21' THEN 'y'
            WHEN w.store_id = 'family' AND p.family_store_launch >= DATE '2023-12-25'
                 AND p.family_store_launch < DATE '2024-02-21' THEN 'y'
            ELSE 'n' END AS novelty_ytd,
       SUM(w.list_amount) AS total_sales, COUNT(DISTINCT w.member_id) AS members
FROM ({SOCIAL_WINDOW_LINES}) w LEFT JOIN products p ON p.sku_id = w.sku_id
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
"""

CHANNEL_SALES_YTD_BY_LINE = f"""
WITH m AS (SELECT product_line, SUM(list_amount) AS s FROM ({PRODUCT_SALES_FACT}) f
           WHERE period_ytd = '2024_ytd' GROUP BY product_line),
s AS ({_BY_LINE})
SELECT COALESCE(m.product_line, s.product_line) AS product_line,
       CAST(COALESCE(m.s, 0) AS DECIMAL(28, 2)) AS marketplace_sales,
       CAST(COALESCE(s.total_sales, 0) AS DECIMAL(28, 2)) AS social_sales
FROM m FULL OUTER JOIN s ON m.product_line IS NOT DISTINCT FROM s.product_line
ORDER BY 1 NULLS LAST
"""

SOCIAL_SALES_YTD_BY_LIFE_STAGE = f"""
WITH x AS (
  SELECT w.*, c1.fiscal_year AS sale_year, c1.fiscal_month AS sale_month,
         c2.fiscal_year AS reg_year, c2.fiscal_month AS reg_month,
         (a.member_id IS NOT NULL) AS prior_year_shopper
  FROM ({SOCIAL_WINDOW_LINES}) w
  LEFT JOIN fiscal_calendar c1 ON c1.cal_date = w.sale_date
  LEFT JOIN fiscal_calendar c2 ON c2.cal_date = w.registered_on
  LEFT JOIN ({ANNUAL_SOCIAL_MEMBERS}) a ON a.member_id = w.member_id AND a.fiscal_year = c1.fiscal_year - 1),
s AS (SELECT list_amount, member_id,
        {life_stages('reg_year', 'reg_month', 'sale_year', 'sale_month', 'prior_year_shopper')} FROM x)
SELECT life_stage_fy, life_stage_ytd, SUM(list_amount) AS total_sales, COUNT(DISTINCT member_id) AS members
FROM s GROUP BY 1, 2 ORDER BY 1, 2
"""

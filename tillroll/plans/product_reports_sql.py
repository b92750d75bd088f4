"""DuckDB SQL for :mod:`tillroll.plans.product_reports`."""

from tillroll.plans.base_sql import PRODUCT_SALES_FACT, QUALIFYING_LINES

FY = "('2022_fy', '2023_fy')"
YTD = "('2023_ytd', '2024_ytd')"


def _report(period: str, periods: str, dims: list[str], where: str = "") -> str:
    keys = ", ".join([period, *dims])
    extra = f" AND {where}" if where else ""
    return (
        f"SELECT {keys}, SUM(list_amount) AS total_sales FROM ({PRODUCT_SALES_FACT}) fact "
        f"WHERE {period} IN {periods}{extra} GROUP BY {keys} "
        f"ORDER BY " + ", ".join(f"{k} NULLS LAST" for k in [period, *dims])
    )


SALES_FY_BY_LINE = _report("period_fy", FY, ["product_line"])
SALES_YTD_BY_LINE = _report("period_ytd", YTD, ["product_line"])
SALES_FY_BY_FOCUS_SKU = _report("period_fy", FY, ["sku_id"], "focus_flag = 'y'")
SALES_YTD_BY_FOCUS_SKU = _report("period_ytd", YTD, ["sku_id"], "focus_flag = 'y'")
SALES_FY_BY_AUDIENCE = _report("period_fy", FY, ["adult_flag"])
SALES_YTD_BY_AUDIENCE = _report("period_ytd", YTD, ["adult_flag"])
SALES_FY_TOTAL = _report("period_fy", FY, [])
SALES_YTD_TOTAL = _report("period_ytd", YTD, [])


def _tagged(name: str, period: str, periods: str, dim: str, where: str = "") -> str:
    extra = f" AND {where}" if where else ""
    return (
        f"SELECT '{name}' AS report, {period} AS period, {dim} AS dim, SUM(list_amount) AS total_sales "
        f"FROM fact WHERE {period} IN {periods}{extra} GROUP BY {period}, {dim}"
    )


PRODUCT_SALES_REPORTS = f"WITH fact AS ({PRODUCT_SALES_FACT}) " + " UNION ALL ".join([
    _tagged("fy_by_line", "period_fy", FY, "product_line"),
    _tagged("ytd_by_line", "period_ytd", YTD, "product_line"),
    _tagged("fy_by_focus_sku", "period_fy", FY, "CAST(sku_id AS VARCHAR)", "focus_flag = 'y'"),
    _tagged("ytd_by_focus_sku", "period_ytd", YTD, "CAST(sku_id AS VARCHAR)", "focus_flag = 'y'"),
    _tagged("fy_by_audience", "period_fy", FY, "adult_flag"),
    _tagged("ytd_by_audience", "period_ytd", YTD, "adult_flag"),
    _tagged("fy_total", "period_fy", FY, "CAST(NULL AS VARCHAR)"),
    _tagged("ytd_total", "period_ytd", YTD, "CAST(NULL AS VARCHAR)"),
])

TOP_SKUS_BY_SALES = f"""
WITH s AS (SELECT period_fy, sku_id, SUM(list_amount) AS total_sales FROM ({PRODUCT_SALES_FACT}) fact
           WHERE period_fy IN {FY} GROUP BY period_fy, sku_id),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY period_fy ORDER BY total_sales DESC, sku_id)
                     AS INTEGER) AS sales_rank FROM s)
SELECT r.period_fy, r.sales_rank, r.sku_id, p.product_line, r.total_sales
FROM r LEFT JOIN products p ON p.sku_id = r.sku_id
WHERE r.sales_rank <= 10
ORDER BY r.period_fy, r.sales_rank
"""

SALES_BY_FISCAL_MONTH = f"""
SELECT c.fiscal_year, c.fiscal_month, SUM(l.list_amount) AS total_sales, COUNT(*) AS lines,
       COUNT(DISTINCT l.order_id) AS orders
FROM ({QUALIFYING_LINES}) l LEFT JOIN fiscal_calendar c ON c.cal_date = CAST(l.paid_at AS DATE)
GROUP BY c.fiscal_year, c.fiscal_month
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

SALES_FY_BY_STORE_CHANNEL = """
SELECT CAST(c.fiscal_year AS VARCHAR) || '_fy' AS period_fy, l.channel,
       SUM(l.list_amount) AS total_sales, COUNT(DISTINCT l.order_id) AS orders
FROM order_lines l JOIN fiscal_calendar c ON c.cal_date = CAST(l.paid_at AS DATE)
WHERE l.is_delivered = 'Y' AND l.is_gift_by_value = 'N' AND l.paid_price >= 59
  AND l.list_price > 0 AND CAST(l.paid_at AS DATE) < DATE '2024-02-21'
  AND c.fiscal_year IN (2022, 2023)
GROUP BY 1, 2 ORDER BY 1, 2
"""

SKU_PRICE_TIERS = """
SELECT p.sku_id, p.retail_price, CASE WHEN a.sku_id IS NOT NULL THEN 'y' ELSE 'n' END AS adult_flag,
       CASE WHEN a.sku_id IS NOT NULL THEN
              (CASE WHEN p.retail_price < 499 THEN 'lpp' WHEN p.retail_price < 1600 THEN 'mpp'
                    WHEN p.retail_price >= 1600 THEN 'hpp' ELSE 'exception' END)
            ELSE (CASE WHEN p.retail_price < 399 THEN 'lpp' WHEN p.retail_price < 1000 THEN 'mpp'
                       WHEN p.retail_price >= 1000 THEN 'hpp' ELSE 'exception' END) END AS price_tier
FROM products p
LEFT JOIN (SELECT sku_id FROM sku_lists WHERE list_name = 'adult') a ON a.sku_id = CAST(p.sku_id AS VARCHAR)
"""

SKU_NOVELTY = """
SELECT sku_id,
  CASE WHEN marketplace_launch >= DATE '2023-12-25' AND marketplace_launch < DATE '2024-02-21' THEN 'y' ELSE 'n' END
    AS novelty_marketplace,
  CASE WHEN brand_store_launch >= DATE '2023-12-25' AND brand_store_launch < DATE '2024-02-21' THEN 'y' ELSE 'n' END
    AS novelty_brand_store,
  CASE WHEN family_store_launch >= DATE '2023-12-25' AND family_store_launch < DATE '2024-02-21' THEN 'y' ELSE 'n' END
    AS novelty_family_store
FROM products
"""

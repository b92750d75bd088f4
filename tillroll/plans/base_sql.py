"""DuckDB SQL for the standard settings: the shared row
populations.  The query modules' ``*_sql`` siblings build on these to state,
independently of the DataFrame code, what each query returns; the tests run
both and compare."""

# Qualifying marketplace lines, shopper optional.
QUALIFYING_LINES = """
SELECT * FROM order_lines
WHERE channel = 'marketplace' AND is_delivered = 'Y' AND is_gift_by_value = 'N'
  AND paid_price >= 59 AND list_price > 0 AND CAST(paid_at AS DATE) < DATE '2024-02-21'
"""

# Qualifying marketplace lines with a shopper.
IDENTIFIED_LINES = QUALIFYING_LINES + " AND shopper_id IS NOT NULL"

# Qualified member lines (price-based gift flag).
MEMBER_LINES = IDENTIFIED_LINES + " AND is_member = 1"

# Member purchase history (plain gift flag).
HISTORY_LINES = """
SELECT * FROM order_lines
WHERE channel = 'marketplace' AND is_delivered = 'Y' AND is_gift = 'N'
  AND paid_price >= 59 AND list_price > 0 AND CAST(paid_at AS DATE) < DATE '2024-02-21'
  AND shopper_id IS NOT NULL AND is_member = 1
"""

# Social member lines of the 2024 window.
SOCIAL_WINDOW_LINES = """
SELECT * FROM social_sales
WHERE member_id IS NOT NULL AND is_member = 1
  AND sale_date >= DATE '2024-01-01' AND sale_date < DATE '2024-02-21'
"""

# Period label expressions over a day ``d`` and fiscal year ``y``.
def fy_label(y: str) -> str:
    return f"CASE WHEN {y} IN (2022, 2023) THEN CAST({y} AS VARCHAR) || '_fy' ELSE 'exception' END"


def ytd_label(d: str, y: str) -> str:
    return (
        f"CASE WHEN ({d} >= DATE '2023-01-02' AND {d} < DATE '2023-02-22') "
        f"OR ({d} >= DATE '2024-01-01' AND {d} < DATE '2024-02-21') "
        f"THEN CAST({y} AS VARCHAR) || '_ytd' ELSE 'exception' END"
    )


# Identified marketplace sales with product, list flags and periods.
PRODUCT_SALES_FACT = f"""
SELECT l.shopper_id, CAST(l.paid_at AS DATE) AS sale_date, c.fiscal_year AS sale_year,
       c.fiscal_month AS sale_month, l.paid_at, l.order_id, l.units, l.list_amount, l.sku_id,
       p.product_line, p.sku_name,
       CASE WHEN a.sku_id IS NOT NULL THEN 'y' ELSE 'n' END AS adult_flag,
       CASE WHEN f.sku_id IS NOT NULL THEN 'y' ELSE 'n' END AS focus_flag,
       {fy_label('c.fiscal_year')} AS period_fy,
       {ytd_label('CAST(l.paid_at AS DATE)', 'c.fiscal_year')} AS period_ytd
FROM ({IDENTIFIED_LINES}) l
LEFT JOIN fiscal_calendar c ON c.cal_date = CAST(l.paid_at AS DATE)
LEFT JOIN products p ON p.sku_id = l.sku_id
LEFT JOIN (SELECT sku_id FROM sku_lists WHERE list_name = 'adult') a
       ON a.sku_id = CAST(l.sku_id AS VARCHAR)
LEFT JOIN (SELECT sku_id, start_date, end_date FROM sku_lists WHERE list_name = 'focus') f
       ON f.sku_id = CAST(l.sku_id AS VARCHAR)
      AND f.start_date <= CAST(l.paid_at AS DATE) AND f.end_date >= CAST(l.paid_at AS DATE)
"""

# Distinct (order, city) pairs of headers before the cutoff.
DELIVERY_CITIES = """
SELECT DISTINCT order_id, city AS delivery_city FROM order_headers
WHERE paid_at IS NOT NULL AND CAST(paid_at AS DATE) < DATE '2024-02-21'
"""

# Qualifying marketplace sales on delivery city, city type and periods.
CITY_SALES_FACT = f"""
SELECT dc.delivery_city, COALESCE(ct.city_type, '4_others') AS city_type, l.list_amount,
       CAST(l.paid_at AS DATE) AS sale_date,
       {fy_label('c.fiscal_year')} AS period_fy,
       {ytd_label('CAST(l.paid_at AS DATE)', 'c.fiscal_year')} AS period_ytd
FROM ({QUALIFYING_LINES}) l
LEFT JOIN ({DELIVERY_CITIES}) dc ON dc.order_id = l.order_id
LEFT JOIN cities ct ON ct.city = dc.delivery_city
LEFT JOIN fiscal_calendar c ON c.cal_date = CAST(l.paid_at AS DATE)
"""

# First marketplace shopper binding before the cutoff, with its fiscal period.
REGISTRATIONS = """
SELECT r.shopper_id, r.registered_at, c.fiscal_year AS reg_year, c.fiscal_month AS reg_month
FROM (SELECT id_value AS shopper_id, MIN(bound_at) AS registered_at FROM member_bindings
      WHERE id_type = 'shopper' AND channel = 'marketplace'
        AND bound_at < TIMESTAMP '2024-02-21 00:00:00'
      GROUP BY id_value) r
LEFT JOIN fiscal_calendar c ON c.cal_date = CAST(r.registered_at AS DATE)
"""

# Distinct (shopper, fiscal year) of the member history.
ANNUAL_MEMBER_SHOPPERS = f"""
SELECT DISTINCT h.shopper_id, c.fiscal_year
FROM ({HISTORY_LINES}) h LEFT JOIN fiscal_calendar c ON c.cal_date = CAST(h.paid_at AS DATE)
"""

# Member shopper orders ranked by first qualifying payment.
MARKETPLACE_ORDER_SEQUENCE = f"""
SELECT shopper_id, order_id, order_time,
       CAST(ROW_NUMBER() OVER (PARTITION BY shopper_id ORDER BY order_time, order_id) AS INTEGER)
         AS order_rank
FROM (SELECT shopper_id, order_id, MIN(paid_at) AS order_time FROM ({HISTORY_LINES}) h
      GROUP BY shopper_id, order_id) o
"""


def life_stages(reg_y: str, reg_m: str, sale_y: str, sale_m: str, prior: str) -> str:
    returning = f"CASE WHEN {prior} THEN 'retained' ELSE 'other' END"
    return (
        f"CASE WHEN {reg_y} = {sale_y} THEN 'new' WHEN {reg_y} < {sale_y} THEN {returning} "
        f"ELSE 'exception' END AS life_stage_fy, "
        f"CASE WHEN {reg_y} = {sale_y} AND {reg_m} = {sale_m} THEN 'new' "
        f"WHEN ({reg_y} = {sale_y} AND {reg_m} < {sale_m}) OR {reg_y} < {sale_y} THEN {returning} "
        f"ELSE 'exception' END AS life_stage_ytd"
    )


# Life stage of each member shopper per fiscal month of sale.
SHOPPER_MONTHS = f"""
WITH m AS (
  SELECT DISTINCT l.shopper_id, c.fiscal_year AS sale_year, c.fiscal_month AS sale_month
  FROM ({MEMBER_LINES}) l LEFT JOIN fiscal_calendar c ON c.cal_date = CAST(l.paid_at AS DATE)),
x AS (
  SELECT m.*, r.registered_at, r.reg_year, r.reg_month, (p.shopper_id IS NOT NULL) AS prior_year_shopper
  FROM m LEFT JOIN ({REGISTRATIONS}) r ON r.shopper_id = m.shopper_id
  LEFT JOIN ({ANNUAL_MEMBER_SHOPPERS}) p
         ON p.shopper_id = m.shopper_id AND p.fiscal_year = m.sale_year - 1)
SELECT shopper_id, sale_year, sale_month, registered_at, reg_year, reg_month, prior_year_shopper,
       {life_stages('reg_year', 'reg_month', 'sale_year', 'sale_month', 'prior_year_shopper')}
FROM x
"""

# Member lines with fiscal year and month of sale.
MEMBER_LINES_WITH_PERIOD = f"""
SELECT l.*, CAST(l.paid_at AS DATE) AS sale_date, c.fiscal_year AS sale_year,
       c.fiscal_month AS sale_month
FROM ({MEMBER_LINES}) l LEFT JOIN fiscal_calendar c ON c.cal_date = CAST(l.paid_at AS DATE)
"""

# Member ids with a child, run date today.
MEMBERS_WITH_KIDS = """
SELECT member_id FROM member_relatives WHERE person_type = 2
UNION
SELECT member_id FROM members WHERE has_kid = 1 AND joined_at < CAST(current_date AS TIMESTAMP)
"""

# Shoppers with any listed order.
WATCHLISTED_SHOPPERS = """
SELECT shopper_id, COUNT(DISTINCT platform_order_id) AS listed_orders FROM order_lines
WHERE shopper_id IS NOT NULL
  AND platform_order_id IN (SELECT replace(raw_order_id, ',', '') FROM watchlist_orders)
GROUP BY shopper_id
"""

# First payment of each social order over both feeds, run date 2024-02-21.
SOCIAL_FIRST_PAYMENT = """
SELECT order_id, MIN(paid_at) AS first_paid_at FROM (
  SELECT order_id, paid_at FROM order_lines
  WHERE channel = 'social' AND is_delivered = 'Y' AND is_gift = 'N' AND paid_at IS NOT NULL
    AND CAST(paid_at AS DATE) < DATE '2024-02-21'
  UNION ALL
  SELECT order_id, paid_at FROM b2b_order_lines
  WHERE channel = 'social' AND is_delivered = 'Y' AND is_gift = 'N' AND paid_at IS NOT NULL
    AND CAST(paid_at AS DATE) < DATE '2024-02-21') f
GROUP BY order_id
"""

# Distinct (member, fiscal year) of social member purchases before the cutoff.
ANNUAL_SOCIAL_MEMBERS = """
SELECT DISTINCT s.member_id, c.fiscal_year
FROM social_sales s LEFT JOIN fiscal_calendar c ON c.cal_date = s.sale_date
WHERE s.is_member = 1 AND s.member_id IS NOT NULL AND s.sale_date < DATE '2024-02-21'
"""

# Social member orders ranked by first payment, unpaid last.
SOCIAL_ORDER_SEQUENCE = f"""
WITH o AS (SELECT DISTINCT member_id, order_id FROM social_sales
           WHERE is_member = 1 AND member_id IS NOT NULL AND sale_date < DATE '2024-02-21')
SELECT o.member_id, o.order_id, fp.first_paid_at AS order_time,
       CAST(ROW_NUMBER() OVER (PARTITION BY o.member_id
                               ORDER BY fp.first_paid_at NULLS LAST, o.order_id) AS INTEGER)
         AS order_rank
FROM o LEFT JOIN ({SOCIAL_FIRST_PAYMENT}) fp ON fp.order_id = o.order_id
"""


def price_tier(price: str, adult: str) -> str:
    return (
        f"CASE WHEN {adult} THEN (CASE WHEN {price} < 499 THEN 'lpp' WHEN {price} < 1600 THEN 'mpp' "
        f"WHEN {price} >= 1600 THEN 'hpp' ELSE 'exception' END) "
        f"ELSE (CASE WHEN {price} < 399 THEN 'lpp' WHEN {price} < 1000 THEN 'mpp' "
        f"WHEN {price} >= 1000 THEN 'hpp' ELSE 'exception' END) END"
    )

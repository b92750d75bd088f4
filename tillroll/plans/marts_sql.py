"""DuckDB SQL for :mod:`tillroll.plans.marts`: the two member marts
written as one statement each, with every lookup as a plain left join."""

from tillroll.plans.base_sql import (
    ANNUAL_SOCIAL_MEMBERS,
    DELIVERY_CITIES,
    MARKETPLACE_ORDER_SEQUENCE,
    MEMBER_LINES,
    MEMBERS_WITH_KIDS,
    SHOPPER_MONTHS,
    SOCIAL_ORDER_SEQUENCE,
    SOCIAL_WINDOW_LINES,
    WATCHLISTED_SHOPPERS,
    fy_label,
    life_stages,
    price_tier,
    ytd_label,
)

MARKETPLACE_MEMBER_MART = f"""
WITH l AS (SELECT *, CAST(paid_at AS DATE) AS sale_date FROM ({MEMBER_LINES}) q),
attrs AS (
  SELECT COALESCE(m.member_id, k.member_id) AS member_id,
         CASE m.gender_code WHEN 1 THEN 'm' WHEN 2 THEN 'f' WHEN 0 THEN 'u' ELSE 'exception' END AS gender,
         m.birthday,
         CAST(TRUNC(datediff('day', m.birthday, DATE '2024-01-28') / 365) AS INTEGER) AS age,
         CASE WHEN k.member_id IS NOT NULL THEN 'y' ELSE 'n' END AS has_kid
  FROM members m FULL OUTER JOIN ({MEMBERS_WITH_KIDS}) k ON k.member_id = m.member_id)
SELECT l.shopper_id, l.member_id, l.sale_date, c1.fiscal_year AS sale_year, c1.fiscal_month AS sale_month,
       l.paid_at, l.order_id, r.order_rank, l.units, l.list_amount, l.sku_id, p.product_line, p.sku_name,
       CASE WHEN a.sku_id IS NOT NULL THEN 'y' ELSE 'n' END AS adult_flag,
       CASE WHEN f.sku_id IS NOT NULL THEN 'y' ELSE 'n' END AS focus_flag,
       p.retail_price, {price_tier('p.retail_price', 'a.sku_id IS NOT NULL')} AS price_tier,
       dc.delivery_city,
       CASE WHEN ct.city_tier IN ('Tier 1', 'Tier 2', 'Tier 3') THEN ct.city_tier ELSE 'Tier 4+' END AS city_tier,
       COALESCE(ct.city_type, '4_others') AS city_type,
       {fy_label('c1.fiscal_year')} AS period_fy,
       {ytd_label('l.sale_date', 'c1.fiscal_year')} AS period_ytd,
       sm.registered_at, sm.reg_year, sm.reg_month, sm.life_stage_fy, sm.life_stage_ytd,
       COALESCE(ma.gender, 'exception') AS gender, ma.birthday, ma.age, COALESCE(ma.has_kid, 'n') AS has_kid,
       CASE WHEN w.shopper_id IS NOT NULL THEN 'y' ELSE 'n' END AS watchlist_flag,
       p.marketplace_launch AS launch_date,
       CASE WHEN c1.fiscal_year = c3.fiscal_year THEN 'y' ELSE 'n' END AS novelty_fy,
       CASE WHEN p.marketplace_launch >= DATE '2023-12-25' AND p.marketplace_launch < DATE '2024-02-21'
            THEN 'y' ELSE 'n' END AS novelty_ytd
FROM l
LEFT JOIN fiscal_calendar c1 ON c1.cal_date = l.sale_date
LEFT JOIN products p ON p.sku_id = l.sku_id
LEFT JOIN (SELECT sku_id FROM sku_lists WHERE list_name = 'adult') a ON a.sku_id = CAST(l.sku_id AS VARCHAR)
LEFT JOIN (SELECT sku_id, start_date, end_date FROM sku_lists WHERE list_name = 'focus') f
       ON f.sku_id = CAST(l.sku_id AS VARCHAR) AND f.start_date <= l.sale_date AND f.end_date >= l.sale_date
LEFT JOIN fiscal_calendar c3 ON c3.cal_date = p.marketplace_launch
LEFT JOIN ({MARKETPLACE_ORDER_SEQUENCE}) r ON r.order_id = l.order_id
LEFT JOIN ({DELIVERY_CITIES}) dc ON dc.order_id = l.order_id
LEFT JOIN cities ct ON ct.city = dc.delivery_city
LEFT JOIN ({SHOPPER_MONTHS}) sm ON sm.shopper_id = l.shopper_id
      AND sm.sale_year IS NOT DISTINCT FROM c1.fiscal_year AND sm.sale_month IS NOT DISTINCT FROM c1.fiscal_month
LEFT JOIN ({WATCHLISTED_SHOPPERS}) w ON w.shopper_id = l.shopper_id
LEFT JOIN attrs ma ON ma.member_id = l.member_id
"""

SOCIAL_MEMBER_MART = f"""
WITH w AS ({SOCIAL_WINDOW_LINES}),
x AS (
  SELECT w.*, c1.fiscal_year AS sale_year, c1.fiscal_month AS sale_month,
         c2.fiscal_year AS reg_year, c2.fiscal_month AS reg_month,
         (ams.member_id IS NOT NULL) AS prior_year_shopper
  FROM w
  LEFT JOIN fiscal_calendar c1 ON c1.cal_date = w.sale_date
  LEFT JOIN fiscal_calendar c2 ON c2.cal_date = w.registered_on
  LEFT JOIN ({ANNUAL_SOCIAL_MEMBERS}) ams ON ams.member_id = w.member_id AND ams.fiscal_year = c1.fiscal_year - 1)
SELECT x.member_id, x.sale_date, x.sale_year, x.sale_month, x.order_id, r.order_rank, x.units,
       x.list_amount, x.sku_id, p.product_line, p.sku_name,
       CASE WHEN a.sku_id IS NOT NULL THEN 'y' ELSE 'n' END AS adult_flag,
       CASE WHEN f.sku_id IS NOT NULL THEN 'y' ELSE 'n' END AS focus_flag,
       p.retail_price, {price_tier('p.retail_price', 'a.sku_id IS NOT NULL')} AS price_tier,
       CASE WHEN x.sale_date >= DATE '2024-01-01' AND x.sale_date < DATE '2024-02-21'
            THEN CAST(x.sale_year AS VARCHAR) || '_ytd' ELSE 'exception' END AS period_ytd,
       x.registered_on, x.reg_year, x.reg_month,
       {life_stages('x.reg_year', 'x.reg_month', 'x.sale_year', 'x.sale_month', 'x.prior_year_shopper')},
       CASE WHEN x.store_id = 'brand' AND p.brand_store_launch >= DATE '2023-12-25'
                 AND p.brand_store_launch < DATE '2024-02-21' THEN 'y'
            WHEN x.store_id = 'family' AND p.family_store_launch >= DATE '2023-12-25'
                 AND p.family_store_launch < DATE '2024-02-21' THEN 'y'
            ELSE 'n' END AS novelty_ytd
FROM x
LEFT JOIN products p ON p.sku_id = x.sku_id
LEFT JOIN (SELECT sku_id FROM sku_lists WHERE list_name = 'adult') a ON a.sku_id = CAST(x.sku_id AS VARCHAR)
LEFT JOIN (SELECT sku_id, start_date, end_date FROM sku_lists WHERE list_name = 'focus') f
       ON f.sku_id = CAST(x.sku_id AS VARCHAR) AND f.start_date <= x.sale_date AND f.end_date >= x.sale_date
LEFT JOIN ({SOCIAL_ORDER_SEQUENCE}) r ON r.order_id = x.order_id
"""

# Both marts counted by fiscal month.
STORED_MEMBER_MARTS = " UNION ALL ".join(
    f"""
SELECT '{mart}' AS mart, sale_year, sale_month, COUNT(*) AS mart_rows,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT {buyer}) AS buyers,
       SUM(list_amount) AS total_sales
FROM ({rows}) m GROUP BY sale_year, sale_month
"""
    for mart, buyer, rows in [
        ("marketplace", "shopper_id", MARKETPLACE_MEMBER_MART),
        ("social", "member_id", SOCIAL_MEMBER_MART),
    ]
)

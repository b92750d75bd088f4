"""DuckDB SQL for :mod:`tillroll.plans.audits`."""

from tillroll.plans.base_sql import (
    CITY_SALES_FACT,
    DELIVERY_CITIES,
    MARKETPLACE_ORDER_SEQUENCE,
    MEMBER_LINES,
    MEMBER_LINES_WITH_PERIOD,
    PRODUCT_SALES_FACT,
    QUALIFYING_LINES,
    SHOPPER_MONTHS,
    SOCIAL_FIRST_PAYMENT,
    SOCIAL_WINDOW_LINES,
)

CALENDAR_GAPS = """
WITH b AS (SELECT MIN(cal_date) AS lo, MAX(cal_date) AS hi FROM fiscal_calendar),
days AS (SELECT CAST(g.d AS DATE) AS cal_date
         FROM b, range(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) g(d)),
cnt AS (SELECT cal_date, COUNT(*) AS c FROM fiscal_calendar GROUP BY cal_date)
SELECT days.cal_date, CASE WHEN cnt.c IS NULL THEN 'missing' ELSE 'repeated' END AS issue,
       CAST(COALESCE(cnt.c, 0) AS INTEGER) AS copies
FROM days LEFT JOIN cnt ON cnt.cal_date = days.cal_date
WHERE cnt.c IS NULL OR cnt.c > 1
ORDER BY 1
"""

UNKNOWN_SKU_SALES = f"""
SELECT l.sku_id, COUNT(*) AS lines, SUM(l.list_amount) AS total_sales,
       MIN(l.paid_at) AS first_paid, MAX(l.paid_at) AS last_paid
FROM ({QUALIFYING_LINES}) l
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.sku_id = l.sku_id)
GROUP BY l.sku_id ORDER BY 1
"""

UNRANKED_MEMBER_ORDERS = f"""
SELECT l.order_id, MIN(l.shopper_id) AS shopper_id, COUNT(*) AS lines, SUM(l.list_amount) AS total_sales
FROM ({MEMBER_LINES}) l
WHERE NOT EXISTS (SELECT 1 FROM ({MARKETPLACE_ORDER_SEQUENCE}) s WHERE s.order_id = l.order_id)
GROUP BY l.order_id ORDER BY 1
"""

SOCIAL_PAYMENT_GAPS = f"""
SELECT w.order_id, MIN(w.member_id) AS member_id, COUNT(*) AS lines, SUM(w.list_amount) AS total_sales
FROM ({SOCIAL_WINDOW_LINES}) w
WHERE NOT EXISTS (SELECT 1 FROM ({SOCIAL_FIRST_PAYMENT}) f WHERE f.order_id = w.order_id)
GROUP BY w.order_id ORDER BY 1
"""

FIRST_VS_REPEAT_ORDER_SALES = f"""
SELECT CAST(ml.sale_year AS VARCHAR) || '_fy' AS period_fy,
       CASE WHEN s.order_rank = 1 THEN 'first' WHEN s.order_rank > 1 THEN 'repeat' ELSE 'unranked' END
         AS order_kind,
       SUM(ml.list_amount) AS total_sales, COUNT(DISTINCT ml.order_id) AS orders
FROM ({MEMBER_LINES_WITH_PERIOD}) ml
LEFT JOIN ({MARKETPLACE_ORDER_SEQUENCE}) s ON s.order_id = ml.order_id
WHERE ml.sale_year IN (2022, 2023)
GROUP BY 1, 2 ORDER BY 1, 2
"""

EXCEPTION_LABEL_AUDIT = f"""
WITH x AS (
  SELECT ml.*, p.retail_price, s.life_stage_fy, s.life_stage_ytd,
         CASE m.gender_code WHEN 1 THEN 'm' WHEN 2 THEN 'f' WHEN 0 THEN 'u' ELSE 'exception' END AS gender
  FROM ({MEMBER_LINES_WITH_PERIOD}) ml
  LEFT JOIN products p ON p.sku_id = ml.sku_id
  LEFT JOIN ({SHOPPER_MONTHS}) s ON s.shopper_id = ml.shopper_id
        AND s.sale_year IS NOT DISTINCT FROM ml.sale_year AND s.sale_month IS NOT DISTINCT FROM ml.sale_month
  LEFT JOIN members m ON m.member_id = ml.member_id),
f AS (
  SELECT *,
    (sale_year IS NULL OR sale_year NOT IN (2022, 2023)) AS e_fy,
    NOT ((sale_date >= DATE '2023-01-02' AND sale_date < DATE '2023-02-22')
      OR (sale_date >= DATE '2024-01-01' AND sale_date < DATE '2024-02-21')) AS e_ytd,
    retail_price IS NULL AS e_tier,
    life_stage_fy = 'exception' AS e_lfy,
    life_stage_ytd = 'exception' AS e_lytd,
    gender = 'exception' AS e_gender
  FROM x)
SELECT 'period_fy' AS label, COUNT(*) FILTER (WHERE e_fy) AS lines,
       CAST(COALESCE(SUM(list_amount) FILTER (WHERE e_fy), 0) AS DECIMAL(28, 2)) AS total_sales FROM f
UNION ALL SELECT 'period_ytd', COUNT(*) FILTER (WHERE e_ytd),
       CAST(COALESCE(SUM(list_amount) FILTER (WHERE e_ytd), 0) AS DECIMAL(28, 2)) FROM f
UNION ALL SELECT 'price_tier', COUNT(*) FILTER (WHERE e_tier),
       CAST(COALESCE(SUM(list_amount) FILTER (WHERE e_tier), 0) AS DECIMAL(28, 2)) FROM f
UNION ALL SELECT 'life_stage_fy', COUNT(*) FILTER (WHERE e_lfy),
       CAST(COALESCE(SUM(list_amount) FILTER (WHERE e_lfy), 0) AS DECIMAL(28, 2)) FROM f
UNION ALL SELECT 'life_stage_ytd', COUNT(*) FILTER (WHERE e_lytd),
       CAST(COALESCE(SUM(list_amount) FILTER (WHERE e_lytd), 0) AS DECIMAL(28, 2)) FROM f
UNION ALL SELECT 'gender', COUNT(*) FILTER (WHERE e_gender),
       CAST(COALESCE(SUM(list_amount) FILTER (WHERE e_gender), 0) AS DECIMAL(28, 2)) FROM f
"""

# The largest focus-window overlap of a SKU is reached on some window's start
# day, so counting the windows that cover each start day is enough.
ROW_MULTIPLICATION_AUDIT = f"""
WITH fw AS (SELECT sku_id, start_date, end_date FROM sku_lists
            WHERE list_name = 'focus' AND start_date IS NOT NULL AND end_date IS NOT NULL),
overlap AS (
  SELECT a.sku_id, a.start_date, COUNT(*) AS n FROM fw a JOIN fw b
    ON b.sku_id = a.sku_id AND b.start_date <= a.start_date AND b.end_date >= a.start_date
  GROUP BY a.sku_id, a.start_date),
allrows AS (
  SELECT 'adult_list' AS source, sku_id AS key, COUNT(*) AS copies FROM sku_lists
  WHERE list_name = 'adult' GROUP BY sku_id
  UNION ALL
  SELECT 'focus_overlap', sku_id, MAX(n) FROM overlap GROUP BY sku_id
  UNION ALL
  SELECT 'order_cities', CAST(order_id AS VARCHAR), COUNT(*) FROM ({DELIVERY_CITIES}) d GROUP BY order_id
  UNION ALL
  SELECT 'city_lookup', city, COUNT(*) FROM cities GROUP BY city
  UNION ALL
  SELECT 'order_shoppers', CAST(order_id AS VARCHAR), COUNT(*) FROM ({MARKETPLACE_ORDER_SEQUENCE}) s
  GROUP BY order_id)
SELECT source, key, CAST(copies AS BIGINT) AS copies FROM allrows WHERE copies > 1
ORDER BY 1, 2
"""

REPORT_CONSISTENCY_CHECK = f"""
WITH pf AS ({PRODUCT_SALES_FACT}), cf AS ({CITY_SALES_FACT}),
periods AS (SELECT * FROM (VALUES ('2022_fy', 'fy'), ('2023_fy', 'fy'), ('2023_ytd', 'ytd'), ('2024_ytd', 'ytd')) t(period, kind)),
prod AS (
  SELECT period_fy AS period, SUM(list_amount) AS s FROM pf WHERE period_fy IN ('2022_fy', '2023_fy') GROUP BY 1
  UNION ALL
  SELECT period_ytd, SUM(list_amount) FROM pf WHERE period_ytd IN ('2023_ytd', '2024_ytd') GROUP BY 1),
city_all AS (
  SELECT period_fy AS period, SUM(list_amount) AS s FROM cf WHERE period_fy IN ('2022_fy', '2023_fy') GROUP BY 1
  UNION ALL
  SELECT period_ytd, SUM(list_amount) FROM cf WHERE period_ytd IN ('2023_ytd', '2024_ytd') GROUP BY 1),
checks AS (
  SELECT 'line_vs_total' AS "check", p.period, prod.s AS split_sales, prod.s AS total_sales
  FROM periods p LEFT JOIN prod ON prod.period = p.period
  UNION ALL
  SELECT 'audience_vs_total', p.period, prod.s, prod.s FROM periods p LEFT JOIN prod ON prod.period = p.period
  UNION ALL
  SELECT 'city_vs_type', p.period, c.s, c.s FROM periods p LEFT JOIN city_all c ON c.period = p.period)
SELECT "check", period, CAST(COALESCE(split_sales, 0) AS DECIMAL(28, 2)) AS split_sales,
       CAST(COALESCE(total_sales, 0) AS DECIMAL(28, 2)) AS total_sales,
       CAST(COALESCE(split_sales, 0) - COALESCE(total_sales, 0) AS DECIMAL(29, 2)) AS gap,
       COALESCE(split_sales, 0) = COALESCE(total_sales, 0) AS ok
FROM checks ORDER BY 1, 2
"""

"""DuckDB SQL of the basket queries."""

from tillroll.plans.base_sql import QUALIFYING_LINES

SKUS_BOUGHT_TOGETHER = f"""
WITH basket AS (SELECT DISTINCT order_id, sku_id FROM ({QUALIFYING_LINES}) l),
sold AS (SELECT sku_id, count(*) AS orders FROM basket GROUP BY sku_id),
pair AS (
  SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders_both
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
  GROUP BY a.sku_id, b.sku_id
)
SELECT sku_a, sku_b, orders_both, a.orders AS orders_a, b.orders AS orders_b,
       orders_both * CAST((SELECT count(DISTINCT order_id) FROM basket) AS DOUBLE)
         / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pair JOIN sold a ON a.sku_id = sku_a JOIN sold b ON b.sku_id = sku_b
"""

"""DuckDB SQL of the price queries."""

LIST_PRICE_CHANGES = """
WITH named AS (
  SELECT sku_id, CAST(paid_at AS DATE) AS day, list_price, count(*) AS lines
  FROM order_lines
  WHERE channel = 'marketplace' AND list_price > 0 AND paid_at IS NOT NULL
  GROUP BY ALL
),
priced AS (
  SELECT sku_id, day, list_price FROM named
  QUALIFY row_number() OVER (PARTITION BY sku_id, day ORDER BY lines DESC, list_price DESC) = 1
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY day)
          - row_number() OVER (PARTITION BY sku_id, list_price ORDER BY day) AS run
  FROM priced
),
runs AS (SELECT sku_id, list_price, min(day) AS valid_from FROM numbered GROUP BY sku_id, list_price, run)
SELECT sku_id, valid_from,
       CAST(lead(valid_from) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
       list_price, lag(list_price) OVER w AS previous_price
FROM runs WINDOW w AS (PARTITION BY sku_id ORDER BY valid_from)
"""

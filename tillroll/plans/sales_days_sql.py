"""DuckDB SQL of the query for unusual days."""

UNUSUAL_SALES_DAYS = """
WITH sold AS (
  SELECT channel, CAST(paid_at AS DATE) AS day, sum(list_amount) AS sales FROM order_lines
  WHERE is_delivered = 'Y' AND is_gift_by_value = 'N' AND paid_price >= 59 AND list_price > 0
    AND CAST(paid_at AS DATE) < DATE '2024-02-21'
  GROUP BY ALL
),
span AS (
  SELECT channel, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM sold GROUP BY channel
),
days AS (SELECT channel, day, COALESCE(sales, 0) AS sales FROM span LEFT JOIN sold USING (channel, day)),
near AS (
  SELECT a.channel, a.day, CAST(b.sales AS DOUBLE) AS sales
  FROM days a JOIN days b ON a.channel = b.channel
   AND abs(a.day - b.day) BETWEEN 7 AND 56 AND abs(a.day - b.day) % 7 = 0
),
level AS (SELECT channel, day, median(sales) AS expected, min(sales) AS low FROM near GROUP BY ALL),
spread AS (
  SELECT channel, day, any_value(expected) AS expected, any_value(low) AS low,
         median(abs(sales - expected)) AS spread
  FROM near JOIN level USING (channel, day) GROUP BY ALL
),
scored AS (
  SELECT channel, day, sales, expected, low,
         CASE WHEN spread > 0 THEN (CAST(sales AS DOUBLE) - expected) / spread END AS score
  FROM days LEFT JOIN spread USING (channel, day)
)
SELECT channel, day, sales, expected, score,
       CASE WHEN sales = 0 AND low > 0 THEN 'missing'
            WHEN score IS NULL OR score BETWEEN -5 AND 5 THEN 'normal'
            WHEN EXISTS (SELECT 1 FROM scored o WHERE o.channel = s.channel AND o.day <> s.day
                          AND month(o.day) = month(s.day) AND day(o.day) = day(s.day) AND abs(o.score) > 5)
            THEN 'yearly' ELSE 'unusual' END AS status
FROM scored s
"""

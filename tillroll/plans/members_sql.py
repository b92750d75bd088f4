"""DuckDB SQL for :mod:`tillroll.plans.members`."""

from tillroll.plans.base_sql import MEMBER_LINES, MEMBERS_WITH_KIDS, WATCHLISTED_SHOPPERS

MEMBER_PROFILE = f"""
SELECT m.member_id,
       CASE m.gender_code WHEN 1 THEN 'm' WHEN 2 THEN 'f' WHEN 0 THEN 'u' ELSE 'exception' END AS gender,
       m.birthday,
       CAST(TRUNC(datediff('day', m.birthday, DATE '2024-01-28') / 365) AS INTEGER) AS age,
       CASE WHEN k.member_id IS NOT NULL THEN 'y' ELSE 'n' END AS has_kid
FROM members m LEFT JOIN ({MEMBERS_WITH_KIDS}) k ON k.member_id = m.member_id
"""

MEMBER_AGE_COUNTS = f"""
SELECT age, COUNT(*) AS members FROM ({MEMBER_PROFILE}) p GROUP BY age ORDER BY age NULLS LAST
"""

WATCHLIST_ORDER_MATCHES = """
WITH w AS (SELECT raw_order_id, replace(raw_order_id, ',', '') AS listed_id, COUNT(*) AS copies
           FROM watchlist_orders GROUP BY raw_order_id),
hits AS (SELECT platform_order_id, COUNT(DISTINCT shopper_id) AS shoppers FROM order_lines
         WHERE platform_order_id IN (SELECT listed_id FROM w) GROUP BY platform_order_id)
SELECT w.raw_order_id, w.listed_id, hits.platform_order_id IS NOT NULL AS matched,
       COALESCE(hits.shoppers, 0) AS shoppers, w.copies
FROM w LEFT JOIN hits ON hits.platform_order_id = w.listed_id
"""

# One aggregate per channel, met on the member.
CROSS_CHANNEL_MEMBERS = f"""
WITH m AS (SELECT member_id, COUNT(DISTINCT order_id) AS orders, SUM(list_amount) AS sales,
                  MIN(CAST(paid_at AS DATE)) AS first, MAX(CAST(paid_at AS DATE)) AS last
           FROM ({MEMBER_LINES}) l WHERE member_id IS NOT NULL GROUP BY member_id),
s AS (SELECT member_id, COUNT(DISTINCT order_id) AS orders, SUM(list_amount) AS sales,
             MIN(sale_date) AS first, MAX(sale_date) AS last
      FROM social_sales
      WHERE is_member = 1 AND member_id IS NOT NULL AND sale_date < DATE '2024-02-21' GROUP BY member_id)
SELECT member_id,
       CASE WHEN s.orders IS NULL THEN 'marketplace' WHEN m.orders IS NULL THEN 'social' ELSE 'both' END AS channels,
       COALESCE(m.orders, 0) AS marketplace_orders, COALESCE(m.sales, 0) AS marketplace_sales,
       m.first AS marketplace_first, m.last AS marketplace_last,
       COALESCE(s.orders, 0) AS social_orders, COALESCE(s.sales, 0) AS social_sales,
       s.first AS social_first, s.last AS social_last
FROM m FULL JOIN s USING (member_id)
"""

__all__ = [
    "CROSS_CHANNEL_MEMBERS",
    "MEMBERS_WITH_KIDS",
    "MEMBER_AGE_COUNTS",
    "MEMBER_PROFILE",
    "WATCHLISTED_SHOPPERS",
    "WATCHLIST_ORDER_MATCHES",
]

"""DuckDB SQL for :mod:`tillroll.plans.lifecycle`."""

from tillroll.plans.base_sql import (
    ANNUAL_MEMBER_SHOPPERS,
    ANNUAL_SOCIAL_MEMBERS,
    MARKETPLACE_ORDER_SEQUENCE,
    MEMBER_LINES,
    REGISTRATIONS,
    SHOPPER_MONTHS,
    SOCIAL_FIRST_PAYMENT,
    SOCIAL_ORDER_SEQUENCE,
    SOCIAL_WINDOW_LINES,
    life_stages,
)

SHOPPER_FIRST_REGISTRATION = REGISTRATIONS

MONTHLY_NEW_REGISTRATIONS = f"""
SELECT reg_year, reg_month, COUNT(*) AS shoppers FROM ({REGISTRATIONS}) r
GROUP BY reg_year, reg_month ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

RETAINED_SHOPPER_YEARS = f"""
WITH a AS ({ANNUAL_MEMBER_SHOPPERS})
SELECT x.shopper_id, x.fiscal_year FROM a x
WHERE x.fiscal_year IS NOT NULL
  AND EXISTS (SELECT 1 FROM a y WHERE y.shopper_id = x.shopper_id AND y.fiscal_year = x.fiscal_year - 1)
"""

MARKETPLACE_LIFE_STAGE_BY_MONTH = f"""
SELECT shopper_id, sale_year, sale_month, reg_year, reg_month, prior_year_shopper,
       life_stage_fy, life_stage_ytd
FROM ({SHOPPER_MONTHS}) s
"""

NEW_SHOPPERS_BY_MONTH = f"""
SELECT sale_year, sale_month, life_stage_ytd, COUNT(*) AS shoppers FROM ({SHOPPER_MONTHS}) s
GROUP BY 1, 2, 3 ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3
"""

SOCIAL_LIFE_STAGE_BY_MONTH = f"""
WITH m AS (
  SELECT DISTINCT w.member_id, c.fiscal_year AS sale_year, c.fiscal_month AS sale_month, w.registered_on
  FROM ({SOCIAL_WINDOW_LINES}) w LEFT JOIN fiscal_calendar c ON c.cal_date = w.sale_date),
x AS (
  SELECT m.*, r.fiscal_year AS reg_year, r.fiscal_month AS reg_month,
         (p.member_id IS NOT NULL) AS prior_year_shopper
  FROM m LEFT JOIN fiscal_calendar r ON r.cal_date = m.registered_on
  LEFT JOIN ({ANNUAL_SOCIAL_MEMBERS}) p ON p.member_id = m.member_id AND p.fiscal_year = m.sale_year - 1)
SELECT member_id, sale_year, sale_month, registered_on, reg_year, reg_month, prior_year_shopper,
       {life_stages('reg_year', 'reg_month', 'sale_year', 'sale_month', 'prior_year_shopper')}
FROM x
"""

__all__ = [
    "ANNUAL_MEMBER_SHOPPERS",
    "ANNUAL_SOCIAL_MEMBERS",
    "MARKETPLACE_LIFE_STAGE_BY_MONTH",
    "MARKETPLACE_ORDER_SEQUENCE",
    "MONTHLY_NEW_REGISTRATIONS",
    "NEW_SHOPPERS_BY_MONTH",
    "RETAINED_SHOPPER_YEARS",
    "SHOPPER_FIRST_REGISTRATION",
    "SOCIAL_FIRST_PAYMENT",
    "SOCIAL_LIFE_STAGE_BY_MONTH",
    "SOCIAL_ORDER_SEQUENCE",
]

REGISTRATION_COHORT_RETENTION = f"""
WITH registered AS (
  SELECT r.shopper_id, c.fiscal_year AS reg_year, c.fiscal_month AS reg_month
  FROM (
    SELECT id_value AS shopper_id, min(bound_at) AS registered_at FROM member_bindings
    WHERE id_type = 'shopper' AND channel = 'marketplace' AND CAST(bound_at AS DATE) < DATE '2024-02-21'
    GROUP BY id_value
  ) r JOIN fiscal_calendar c ON c.cal_date = CAST(r.registered_at AS DATE)
),
sizes AS (SELECT reg_year, reg_month, count(*) AS cohort_shoppers FROM registered GROUP BY ALL),
bought AS (
  SELECT reg_year, reg_month, (c.fiscal_year - reg_year) * 12 + c.fiscal_month - reg_month AS months_since,
         l.shopper_id, l.list_amount
  FROM ({MEMBER_LINES}) l JOIN registered USING (shopper_id)
  JOIN fiscal_calendar c ON c.cal_date = CAST(l.paid_at AS DATE)
)
SELECT reg_year, reg_month, months_since, cohort_shoppers, count(DISTINCT shopper_id) AS active_shoppers,
       count(DISTINCT shopper_id) / CAST(cohort_shoppers AS DOUBLE) AS retention, sum(list_amount) AS total_sales
FROM bought JOIN sizes USING (reg_year, reg_month)
WHERE months_since >= 0
GROUP BY reg_year, reg_month, months_since, cohort_shoppers
"""

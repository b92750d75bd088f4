"""Column expressions shared by the operators (all built-in Spark functions)."""

from tillroll.functions.dates import before_day, day_literal, in_windows
from tillroll.functions.labels import (
    age_in_years,
    fy_label,
    gender_label,
    life_stage_fy,
    life_stage_ytd,
    launched_in,
    price_tier,
    yes_no,
    ytd_label,
)

__all__ = [
    "age_in_years",
    "before_day",
    "day_literal",
    "fy_label",
    "gender_label",
    "in_windows",
    "launched_in",
    "life_stage_fy",
    "life_stage_ytd",
    "price_tier",
    "yes_no",
    "ytd_label",
]

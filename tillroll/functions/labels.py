"""Label expressions: periods, price tiers, life stages and member attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.dates import in_window, in_windows

EXCEPTION = "exception"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yes_no(condition: Column) -> Column:
    """'y' when the condition holds, else 'n' (NULL counts as not holding)."""
    return F.when(condition, F.lit("y")).otherwise(F.lit("n"))


def fy_label(fiscal_year: Column | str, years) -> Column:
    """'<year>_fy' for the reported fiscal years, else 'exception' (NULL year too)."""
    year = _col(fiscal_year)
    return F.when(year.isin(*years), F.concat(year.cast("string"), F.lit("_fy"))).otherwise(
        F.lit(EXCEPTION)
    )


def ytd_label(day: Column | str, fiscal_year: Column | str, windows) -> Column:
    """'<fiscal year>_ytd' for days inside a year-to-date window, else 'exception'.

    A day inside a window with no calendar row gets NULL, since its fiscal
    year is unknown; reports filtering on the period drop such rows.
    """
    year = _col(fiscal_year)
    return F.when(
        in_windows(day, windows), F.concat(year.cast("string"), F.lit("_ytd"))
    ).otherwise(F.lit(EXCEPTION))


def price_tier(
    price: Column | str, adult_flag: Column | str, adult_bands, other_bands
) -> Column:
    """'lpp', 'mpp' or 'hpp' by the audience's own bands; NULL price is 'exception'.

    A price equal to a band boundary belongs to the higher tier.
    """
    p = _col(price)
    adult = _col(adult_flag) == F.lit("y")
    low = F.when(adult, F.lit(adult_bands[0])).otherwise(F.lit(other_bands[0]))
    high = F.when(adult, F.lit(adult_bands[1])).otherwise(F.lit(other_bands[1]))
    return (
        F.when(p < low, F.lit("lpp"))
        .when(p < high, F.lit("mpp"))
        .when(p >= high, F.lit("hpp"))
        .otherwise(F.lit(EXCEPTION))
    )


def gender_label(code: Column | str) -> Column:
    """Gender codes 1, 2 and 0 as 'm', 'f' and 'u'; anything else, NULL too, is 'exception'."""
    c = _col(code)
    return (
        F.when(c == 1, F.lit("m"))
        .when(c == 2, F.lit("f"))
        .when(c == 0, F.lit("u"))
        .otherwise(F.lit(EXCEPTION))
    )


def age_in_years(birthday: Column | str, anchor: date) -> Column:
    """Days from birthday to ``anchor`` divided by 365, truncated toward zero.

    This is not the calendar age: born 2000-02-01 gives 24 at 2024-01-28.
    Future birthdays give zero or negative ages; NULL stays NULL.
    """
    days = F.datediff(F.lit(anchor), _col(birthday))
    return (days / F.lit(365)).cast("int")


def launched_in(launch: Column | str, window: tuple[date, date]) -> Column:
    """'y' when the launch date is inside the window; a NULL launch is 'n'."""
    return yes_no(in_window(_col(launch), window))


def _returning(prior_year_buyer: Column) -> Column:
    return F.when(prior_year_buyer, F.lit("retained")).otherwise(F.lit("other"))


def life_stage_fy(
    reg_year: Column | str, sale_year: Column | str, prior_year_buyer: Column | str
) -> Column:
    """Yearly life stage of a buyer at a sale.

    'new' when registered in the sale's fiscal year; when registered in an
    earlier year, 'retained' if the buyer also bought in the previous fiscal
    year, else 'other'; 'exception' for a later or unknown year.
    """
    ry, sy = _col(reg_year), _col(sale_year)
    return (
        F.when(ry == sy, F.lit("new"))
        .when(ry < sy, _returning(_col(prior_year_buyer)))
        .otherwise(F.lit(EXCEPTION))
    )


def life_stage_ytd(
    reg_year: Column | str,
    reg_month: Column | str,
    sale_year: Column | str,
    sale_month: Column | str,
    prior_year_buyer: Column | str,
) -> Column:
    """Monthly life stage: 'new' only in the registration month itself.

    Registered earlier in the same fiscal year, or in an earlier year, the
    buyer is returning ('retained' or 'other' as for the yearly stage); a later
    month or an unknown date is 'exception'.
    """
    ry, rm, sy, sm = _col(reg_year), _col(reg_month), _col(sale_year), _col(sale_month)
    return (
        F.when((ry == sy) & (rm == sm), F.lit("new"))
        .when(((ry == sy) & (rm < sm)) | (ry < sy), _returning(_col(prior_year_buyer)))
        .otherwise(F.lit(EXCEPTION))
    )

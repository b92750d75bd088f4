"""Placing dates on the fiscal calendar.

The fiscal calendar is an input table, one row per day.  It is looked up, never
computed, and a day missing from it gives NULL year and month.  The calendar
has one row per day of its span, so its size is fixed by the date range and
not by sales; Spark broadcasts it by its size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_fiscal_period(
    df: DataFrame,
    calendar: DataFrame,
    date_col: str,
    year_col: str,
    month_col: str | None = None,
) -> DataFrame:
    """Left join the fiscal year (and month) of ``date_col``.

    The calendar is unique on its day, so this never repeats rows.  Every
    lookup broadcasts the same three calendar columns under the same names,
    so one query that places several dates (sale, registration, launch)
    builds the broadcast once and reuses it.
    """
    cal = calendar.select(
        F.col("cal_date").alias("_cal_date"),
        F.col("fiscal_year").alias("_cal_year"),
        F.col("fiscal_month").alias("_cal_month"),
    )
    joined = df.join(cal, df[date_col] == cal["_cal_date"], "left")
    joined = joined.withColumnRenamed("_cal_year", year_col)
    if month_col:
        joined = joined.withColumnRenamed("_cal_month", month_col)
    return joined.drop("_cal_date", "_cal_month")


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Days missing between the first and last calendar day, and repeated days.

    The day span is generated from the calendar's own bounds with
    ``sequence``; its size is the number of days, independent of sales.
    """
    counts = calendar.groupBy("cal_date").agg(F.count(F.lit(1)).alias("copies"))
    bounds = calendar.agg(F.min("cal_date").alias("lo"), F.max("cal_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("cal_date"))
    joined = days.join(counts, "cal_date", "left")
    return joined.where(F.col("copies").isNull() | (F.col("copies") > 1)).select(
        "cal_date",
        F.when(F.col("copies").isNull(), F.lit("missing"))
        .otherwise(F.lit("repeated"))
        .alias("issue"),
        F.coalesce(F.col("copies"), F.lit(0)).cast("int").alias("copies"),
    )

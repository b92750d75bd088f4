"""Days on which a channel sold unusually much or little."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.sales import all_channel_sales
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.tables import SalesTables

# Weeks before and after a day whose same weekday tells what is usual.
WEEKS = 8
# A day stands out if its sales are more than this many spreads from the usual level.
BOUND = 5


def _median(values: Column) -> Column:
    """The middle of an array, or the mean of its middle two; null if it is empty."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def unusual_sales_days(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Every day of each channel with its sales, the usual level and whether it stands out.

    The usual level and spread are medians over the same weekday in nearby weeks, so one
    odd day hardly moves them.  A day without sales amid weeks that all sold is 'missing',
    as after a failed load.  One that stands out is 'yearly' if the same date of another
    year does too, else 'unusual'.
    """
    lines = all_channel_sales(SalesTables(spark, data_dir).order_lines, settings)
    sold = lines.groupBy("channel", F.to_date("paid_at").alias("day")).agg(F.sum("list_amount").alias("sales"))
    span = sold.groupBy("channel").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    days = (
        sold.unionByName(span.withColumn("sales", F.lit(0).cast("decimal(28,2)")))
        .groupBy("channel", "day")
        .agg(F.sum("sales").cast("decimal(28,2)").alias("sales"))
    )
    # From here on there is one row for each day of a channel, whatever the sales.
    weekday = Window.partitionBy("channel", F.dayofweek("day")).orderBy("day")
    amount = F.col("sales").cast("double")
    near = F.concat(
        F.collect_list(amount).over(weekday.rowsBetween(-WEEKS, -1)),
        F.collect_list(amount).over(weekday.rowsBetween(1, WEEKS)),
    )
    scored = (
        days.withColumn("near", near)
        .withColumn("expected", _median(F.col("near")))
        .withColumn("spread", _median(F.transform("near", lambda s: F.abs(s - F.col("expected")))))
        .withColumn("score", F.when(F.col("spread") > 0, (amount - F.col("expected")) / F.col("spread")))
    )
    date = Window.partitionBy("channel", F.month("day"), F.dayofmonth("day"))
    out = F.coalesce(F.abs("score") > BOUND, F.lit(False))
    missing = (F.col("sales") == 0) & (F.size("near") > 0) & F.forall("near", lambda s: s > 0)
    status = (
        F.when(missing, "missing")
        .when(~out, "normal")
        .when(F.count_if(out).over(date) > 1, "yearly")
        .otherwise("unusual")
    )
    return scored.select("channel", "day", "sales", "expected", "score", status.alias("status"))

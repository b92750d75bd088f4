"""Full fiscal year sales by city type, kept current while order lines and
order headers both stream in.

A line's city comes from its order's headers, which may arrive before or after
the line, and a late header can add a second city.  The job therefore keeps two
narrow tables, each order's sales per fiscal year and its delivery cities.  For
the orders that a micro-batch touches, it takes back what they added to the
totals so far and adds what they add now, so the totals are restated exactly
when an order moves city, without recomputing any other order.  Amounts travel
as whole cents so the sums stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import before_day
from tillroll.functions.labels import fy_label
from tillroll.operators.calendar import attach_fiscal_period
from tillroll.operators.geography import OTHER_TYPE
from tillroll.operators.reports import sorted_by
from tillroll.operators.sales import qualifying_sales
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.tables import SalesTables, stream_table
from tillroll.streaming.batches import BatchTable, summed
from tillroll.streaming.jobs import JobPaths, run_to_end, start

AMOUNTS = {"cents": "bigint", "lines": "bigint"}


def order_events(
    spark: SparkSession, data_dir: str, settings: ReportSettings, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Both feeds as one stream of per-order events.

    Lines become ('line', fiscal-year period, cents); only lines of the
    reported full years matter.  Headers before the cutoff become ('header',
    city).
    """
    t = SalesTables(spark, data_dir)
    lines = qualifying_sales(stream_table(spark, data_dir, "order_lines", max_files_per_trigger), settings)
    lines = attach_fiscal_period(
        lines.withColumn("_day", F.to_date("paid_at")), t.fiscal_calendar, "_day", "_fy_year"
    ).withColumn("period_fy", fy_label("_fy_year", settings.fiscal_years))
    line_events = lines.where(F.col("period_fy").isin(*settings.fy_periods)).select(
        "order_id",
        F.lit("line").alias("kind"),
        "period_fy",
        (F.col("list_amount") * 100).cast("bigint").alias("cents"),
        F.lit(None).cast("string").alias("city"),
    )
    headers = stream_table(spark, data_dir, "order_headers", max_files_per_trigger)
    header_events = headers.where(before_day("paid_at", settings.cutoff)).select(
        "order_id",
        F.lit("header").alias("kind"),
        F.lit(None).cast("string").alias("period_fy"),
        F.lit(None).cast("bigint").alias("cents"),
        "city",
    )
    return line_events.unionByName(header_events)


def order_sales_table(spark: SparkSession, table: str) -> BatchTable:
    """Each order's cents and number of lines per fiscal year."""
    schema = "order_id bigint, period_fy string, cents bigint, lines bigint"
    return BatchTable(spark, f"{table}/order_sales", schema, summed(["order_id", "period_fy"], AMOUNTS))


def order_cities_table(spark: SparkSession, table: str) -> BatchTable:
    """Each order's delivery cities; a header without a city counts as one."""
    return BatchTable(spark, f"{table}/order_cities", "order_id bigint, city string", DataFrame.distinct)


def totals_table(spark: SparkSession, table: str) -> BatchTable:
    schema = "period_fy string, city_type string, cents bigint, lines bigint"
    return BatchTable(spark, f"{table}/totals", schema, summed(["period_fy", "city_type"], AMOUNTS))


def sales_by_city_type(sales: DataFrame, cities: DataFrame, segments: DataFrame) -> DataFrame:
    """Order sales in each of the order's cities; orders without a header have no city."""
    segments = segments.select(F.col("city").alias("_seg_city"), "city_type")
    placed = sales.join(cities, "order_id", "left")
    return placed.join(segments, placed["city"] == segments["_seg_city"], "left").select(
        "period_fy", F.coalesce("city_type", F.lit(OTHER_TYPE)).alias("city_type"), "cents", "lines"
    )


def start_city_fy_totals(
    spark: SparkSession,
    data_dir: str,
    paths: JobPaths,
    settings: ReportSettings = STANDARD,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the job; every micro-batch brings the tables under ``paths.table`` up to date."""
    order_sales = order_sales_table(spark, paths.table)
    order_cities = order_cities_table(spark, paths.table)
    totals = totals_table(spark, paths.table)
    segments = SalesTables(spark, data_dir).cities

    def write(batch: DataFrame, batch_id: int) -> None:
        events = batch.persist()
        try:
            sales = events.where("kind = 'line'").select(
                "order_id", "period_fy", "cents", F.lit(1).cast("bigint").alias("lines")
            )
            cities = events.where("kind = 'header'").select("order_id", "city")
            touched = events.select("order_id").distinct()
            old_sales = order_sales.before(batch_id).join(touched, "order_id", "left_semi")
            old_cities = order_cities.before(batch_id).join(touched, "order_id", "left_semi").distinct()
            taken_back = sales_by_city_type(old_sales, old_cities, segments).withColumns(
                {name: -F.col(name) for name in AMOUNTS}
            )
            added = sales_by_city_type(
                old_sales.unionByName(sales), old_cities.unionByName(cities).distinct(), segments
            )
            totals.add(taken_back.unionByName(added), batch_id)
            order_sales.add(sales, batch_id)
            order_cities.add(cities, batch_id)
        finally:
            events.unpersist()

    events = order_events(spark, data_dir, settings, max_files_per_trigger)
    return start(events, "city_sales_fy", paths.checkpoint, "append", write, available_now)


def read_city_fy_totals(spark: SparkSession, table: str) -> DataFrame:
    totals = totals_table(spark, table).current().where("lines > 0")
    amount = (F.col("cents").cast("decimal(38,0)") / F.lit(100)).cast("decimal(28,2)")
    return sorted_by(
        totals.select("period_fy", "city_type", amount.alias("total_sales")), ["period_fy", "city_type"]
    )


def stream_city_sales_fy(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Bring the streamed city-type totals up to date with both feeds under
    ``data_dir`` and return them."""
    paths = JobPaths.for_job(spark, "stream_city_sales_fy", data_dir, settings)
    run_to_end(start_city_fy_totals(spark, data_dir, paths, settings))
    return read_city_fy_totals(spark, paths.table)

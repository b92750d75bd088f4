"""Year-to-date sales totals kept current while order lines stream in.

The stream runs the product sales fact's own filters and lookups on every new
line (stream-static joins against the fixed calendar and list tables), so a
line matching two list rows counts twice, as in the batch report.  Product
attributes are not needed for totals and are not looked up.  Every micro-batch
adds its sums, one row per period, to the totals table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.reports import sorted_by
from tillroll.plans.facts import build_product_sales_fact
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.tables import SalesTables, stream_table
from tillroll.streaming.batches import BatchTable, summed
from tillroll.streaming.jobs import JobPaths, run_to_end, start


def ytd_lines_stream(
    spark: SparkSession, data_dir: str, settings: ReportSettings, max_files_per_trigger: int | None = None
) -> DataFrame:
    lines = stream_table(spark, data_dir, "order_lines", max_files_per_trigger)
    fact = build_product_sales_fact(
        SalesTables(spark, data_dir), settings, order_lines=lines, with_product=False
    )
    return fact.where(F.col("period_ytd").isin(*settings.ytd_periods)).select(
        "period_ytd", F.col("list_amount").alias("total_sales")
    )


def totals_table(spark: SparkSession, table: str) -> BatchTable:
    return BatchTable(
        spark, table, "period_ytd string, total_sales decimal(28,2)",
        summed(["period_ytd"], {"total_sales": "decimal(28,2)"}),
    )


def start_ytd_totals(
    spark: SparkSession,
    data_dir: str,
    paths: JobPaths,
    settings: ReportSettings = STANDARD,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the job; every micro-batch adds its sums to ``paths.table``."""
    lines = ytd_lines_stream(spark, data_dir, settings, max_files_per_trigger)
    totals = totals_table(spark, paths.table)
    return start(lines, "sales_ytd_totals", paths.checkpoint, "append", totals.add, available_now)


def read_ytd_totals(spark: SparkSession, table: str) -> DataFrame:
    return sorted_by(totals_table(spark, table).current(), ["period_ytd"])


def stream_sales_ytd_total(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Bring the streamed YTD totals up to date with all lines under
    ``data_dir`` and return them."""
    paths = JobPaths.for_job(spark, "stream_sales_ytd_total", data_dir, settings)
    run_to_end(start_ytd_totals(spark, data_dir, paths, settings))
    return read_ytd_totals(spark, paths.table)

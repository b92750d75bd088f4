"""Each social order's first payment, maintained while both payment feeds stream in.

Each micro-batch reduces its counting payment rows to one minimum per order
and adds them to the result table, which takes the minimum again as it merges
batches.  A later row with an earlier time so replaces the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.lifecycle import social_payments
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.tables import stream_table
from tillroll.streaming.batches import BatchTable
from tillroll.streaming.jobs import JobPaths, run_to_end, start


def payment_stream(
    spark: SparkSession, data_dir: str, settings: ReportSettings, max_files_per_trigger: int | None = None
) -> DataFrame:
    return social_payments(
        stream_table(spark, data_dir, "order_lines", max_files_per_trigger),
        stream_table(spark, data_dir, "b2b_order_lines", max_files_per_trigger),
        settings,
    )


def first_payment_table(spark: SparkSession, table: str) -> BatchTable:
    return BatchTable(
        spark, table, "order_id bigint, first_paid_at timestamp_ntz",
        lambda rows: rows.groupBy("order_id").agg(F.min("first_paid_at").alias("first_paid_at")),
    )


def start_first_payment(
    spark: SparkSession,
    data_dir: str,
    paths: JobPaths,
    settings: ReportSettings = STANDARD,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the job; every micro-batch upserts into ``paths.table``."""
    payments = payment_stream(spark, data_dir, settings, max_files_per_trigger).select(
        "order_id", F.col("paid_at").alias("first_paid_at")
    )
    table = first_payment_table(spark, paths.table)
    return start(payments, "social_first_payment", paths.checkpoint, "append", table.add, available_now)


def read_first_payment(spark: SparkSession, table: str) -> DataFrame:
    """Current first payment per order."""
    return first_payment_table(spark, table).current()


def stream_social_first_payment(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Bring the first-payment table up to date with both feeds under
    ``data_dir`` and return it."""
    paths = JobPaths.for_job(spark, "stream_social_first_payment", data_dir, settings)
    run_to_end(start_first_payment(spark, data_dir, paths, settings))
    return read_first_payment(spark, paths.table)

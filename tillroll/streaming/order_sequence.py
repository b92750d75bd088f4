"""Marketplace order ranks, kept current while order lines stream in.

The stored table has one row per shopper and order: its first payment, the day of that
payment and the order's rank within the day.  A late line can lower an order's first
payment, and with it move the order to an earlier day, but it changes the ranks within
those two days only.  So a batch

1. reads the stored orders of the shoppers it has lines of (the table is partitioned by
   shopper bucket, so the rest is not read);
2. keeps the orders that are new or now paid earlier; and
3. writes their days anew under the batch's number.  The newest number of a day counts.

An order's rank over all days is its rank within the day plus the shopper's orders on
earlier days.  Not even a shopper with a large share of all orders is restated whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.sales import member_history
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.tables import stream_table
from tillroll.streaming.batches import BatchTable
from tillroll.streaming.jobs import JobPaths, run_to_end, start

DAY = ["shopper_id", "pay_day"]
SCHEMA = "shopper_id string, pay_day date, order_id bigint, order_time timestamp_ntz, day_rank int, batch bigint, bucket int"


def newest_days(rows: DataFrame) -> DataFrame:
    """The rows of each shopper's day as the latest batch that restated it left them."""
    latest = rows.withColumn("_latest", F.max("batch").over(Window.partitionBy(*DAY)))
    return latest.where(F.col("batch") == F.col("_latest")).drop("_latest")


def order_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, SCHEMA, newest_days, partition="bucket")


def restated_days(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """The days that ``fresh`` (shopper_id, order_id, order_time) changes, ranked anew.

    ``stored`` has the current rows of at least the shoppers of ``fresh``.  A day that
    lost its last order gets one row without an order, which hides the old ones.
    """
    orders = stored.where(F.col("order_id").isNotNull()).select(*DAY, "order_id", "order_time")
    known = orders.select(
        "shopper_id", "order_id", F.col("pay_day").alias("old_day"), F.col("order_time").alias("old_time")
    )
    changed = (
        fresh.join(known, ["shopper_id", "order_id"], "left")
        .where(F.col("old_time").isNull() | (F.col("order_time") < F.col("old_time")))
        .withColumn("pay_day", F.to_date("order_time"))
    )
    left_days = changed.where(F.col("old_day") != F.col("pay_day")).select("shopper_id", F.col("old_day").alias("pay_day"))
    days = changed.select(*DAY).union(left_days).distinct()
    kept = orders.join(days, DAY, "left_semi").join(changed, ["shopper_id", "order_id"], "left_anti")
    now = kept.unionByName(changed.select(*kept.columns))
    by_time = Window.partitionBy(*DAY).orderBy("order_time", "order_id")
    ranked = now.withColumn("day_rank", F.row_number().over(by_time))
    emptied = days.join(now, DAY, "left_anti")
    return ranked.unionByName(emptied, allowMissingColumns=True)


def ranked_over_days(rows: DataFrame) -> DataFrame:
    """Ranks over all days of each shopper, from the stored ranks within the days."""
    orders = rows.where(F.col("order_id").isNotNull())
    earlier = Window.partitionBy("shopper_id").orderBy("pay_day").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shopper and day with an order.
    days = orders.groupBy(*DAY).agg(F.count("*").alias("orders")).select(
        *DAY, F.coalesce(F.sum("orders").over(earlier), F.lit(0)).alias("before")
    )
    return orders.join(days, DAY).select(
        "shopper_id", "order_id", "order_time", (F.col("before") + F.col("day_rank")).cast("int").alias("order_rank")
    )


def start_order_sequence(
    spark: SparkSession,
    data_dir: str,
    paths: JobPaths,
    settings: ReportSettings = STANDARD,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = 256,
):
    """Start the job; every micro-batch restates the days it changes in ``paths.table``.

    Choose ``buckets`` once per table: the more there are, the less a batch with few
    shoppers reads.
    """
    history = member_history(stream_table(spark, data_dir, "order_lines", max_files_per_trigger), settings)
    table = order_table(spark, paths.table)
    bucket = F.pmod(F.xxhash64("shopper_id"), F.lit(buckets)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.groupBy("shopper_id", "order_id").agg(F.min("paid_at").alias("order_time"))
        touched = [r[0] for r in batch.select(bucket).distinct().collect()]  # at most ``buckets`` numbers
        stored = table.before(batch_id).where(F.col("bucket").isin(touched))
        stored = newest_days(stored.join(fresh.select("shopper_id").distinct(), "shopper_id", "left_semi"))
        days = restated_days(fresh, stored)
        table.add(days.withColumns({"batch": F.lit(batch_id).cast("long"), "bucket": bucket}), batch_id)

    return start(
        history.select("shopper_id", "order_id", "paid_at"), "member_order_sequence", paths.checkpoint, "append",
        write, available_now,
    )


def read_order_sequence(spark: SparkSession, table: str) -> DataFrame:
    """Each shopper's orders with their current ranks."""
    return ranked_over_days(order_table(spark, table).current())


def stream_member_order_sequence(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Bring the streamed order ranks up to date with all lines under ``data_dir``
    and return them."""
    paths = JobPaths.for_job(spark, "stream_member_order_sequence", data_dir, settings)
    run_to_end(start_order_sequence(spark, data_dir, paths, settings))
    return read_order_sequence(spark, paths.table)

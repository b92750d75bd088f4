"""The enriched marketplace member table, kept current as order lines stream in.

A late line can change much more than its own row: the ranks of every order
of its shopper, the shopper's life stages in later months, and (when it is a
listed reseller order) the reseller flag of all the shopper's rows.  So each
micro-batch

1. stages its raw lines in the partitions ``shopper_bucket=B/batch_id=N`` of a
   staging table (a replay rewrites the same partitions, so no line is staged
   twice, and later reads of a few buckets prune the rest);
2. finds the shoppers it affects: its own shoppers, whose ranks may change on
   all their orders, plus everyone else on any of those orders, because ranks
   are joined on the order id alone;
3. rebuilds the mart rows of every shopper in the affected shopper buckets
   from the staged lines, with the same builder as the batch mart; and
4. replaces only those bucket partitions of the mart table.

The mart is stored partitioned by ``shopper_bucket`` (a hash of the shopper),
so a batch rewrites the buckets it touches and leaves the rest in place.  The
other tables (products, bindings, headers, members, watchlist) are read as
they stand when the batch runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tillroll.plans.marts import MARKETPLACE_MART_COLUMNS, build_marketplace_member_mart
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.tables import SCHEMAS, SalesTables, stream_table
from tillroll.streaming.jobs import JobPaths, run_to_end, start

LINE_COLUMNS = [f.name for f in SCHEMAS["order_lines"].fields]
STAGED_SCHEMA = StructType(
    SCHEMAS["order_lines"].fields
    + [StructField("shopper_bucket", IntegerType(), True), StructField("batch_id", LongType(), True)]
)


def shopper_bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def restate_batch(
    spark: SparkSession,
    data_dir: str,
    paths: JobPaths,
    settings: ReportSettings,
    buckets: int,
    batch: DataFrame,
    batch_id: int,
) -> None:
    staged_path = paths.table + "/_staged_lines"
    mart_path = paths.table + "/mart"
    (
        # Every part of the mart needs a shopper, so other lines are not staged.
        batch.select(*LINE_COLUMNS)
        .where(F.col("shopper_id").isNotNull())
        .withColumn("shopper_bucket", shopper_bucket("shopper_id", buckets))
        .withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("shopper_bucket", "batch_id")
        .parquet(staged_path)
    )
    staged = spark.read.schema(STAGED_SCHEMA).parquet(staged_path)

    buyers = staged.where(F.col("batch_id") == F.lit(batch_id)).select("shopper_id").distinct()
    pairs = staged.select("order_id", "shopper_id")
    their_orders = pairs.join(buyers, "shopper_id", "left_semi").select("order_id").distinct()
    touched = pairs.join(their_orders, "order_id", "left_semi")
    touched_buckets = touched.select(shopper_bucket("shopper_id", buckets).alias("shopper_bucket")).distinct()

    # Staged lines are partitioned by shopper bucket: this read prunes to the touched ones.
    in_scope = staged.join(touched_buckets, "shopper_bucket", "left_semi")
    scope_orders = in_scope.select("order_id").distinct()
    # Lines of other shoppers on the same orders: their ranks join to these rows.
    co_shoppers = (
        staged.select("order_id", "shopper_id").join(scope_orders, "order_id", "left_semi")
        .select("shopper_id").distinct()
    )
    lines = staged.join(co_shoppers, "shopper_id", "left_semi").drop("shopper_bucket", "batch_id")
    t = SalesTables(spark, data_dir, overrides={"order_lines": lines})
    mart = build_marketplace_member_mart(t, settings).withColumn(
        "shopper_bucket", shopper_bucket("shopper_id", buckets)
    ).join(touched_buckets, "shopper_bucket", "left_semi")
    mart.select(*MARKETPLACE_MART_COLUMNS, "shopper_bucket").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("shopper_bucket").parquet(mart_path)


def start_member_mart(
    spark: SparkSession,
    data_dir: str,
    paths: JobPaths,
    settings: ReportSettings = STANDARD,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the job; every micro-batch restates the shopper buckets it touches."""
    lines = stream_table(spark, data_dir, "order_lines", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        restate_batch(spark, data_dir, paths, settings, buckets, batch, batch_id)

    return start(lines, "marketplace_member_mart", paths.checkpoint, "append", write, available_now)


def read_member_mart(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.parquet(table + "/mart").select(*MARKETPLACE_MART_COLUMNS)
    except AnalysisException:
        empty = build_marketplace_member_mart(SalesTables(spark, "", overrides={
            name: spark.createDataFrame([], SCHEMAS[name]) for name in SCHEMAS
        }), STANDARD)
        return empty


def stream_marketplace_member_mart(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Bring the streamed marketplace member table up to date with all lines
    under ``data_dir`` and return it."""
    paths = JobPaths.for_job(spark, "stream_marketplace_member_mart", data_dir, settings)
    run_to_end(start_member_mart(spark, data_dir, paths, settings))
    return read_member_mart(spark, paths.table)

"""The raw sales tables, with fixed schemas.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reading with
an explicit schema skips inference, keeps types stable across files and is what
a streaming read requires.  Money is ``decimal(18,2)`` and timestamps carry no
zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    # One row per order line of every channel, in update order.
    "order_lines": _schema(
        ("order_id", LongType()),
        ("platform_order_id", StringType()),
        ("shopper_id", StringType()),
        ("member_id", LongType()),
        ("is_member", IntegerType()),
        ("channel", StringType()),
        ("paid_at", TimestampNTZType()),
        ("sku_id", LongType()),
        ("units", IntegerType()),
        ("list_amount", MONEY),
        ("paid_price", MONEY),
        ("list_price", MONEY),
        ("is_delivered", StringType()),
        ("is_gift", StringType()),
        ("is_gift_by_value", StringType()),
        ("updated_at", TimestampNTZType()),
    ),
    # Second payment feed of the social channel.
    "b2b_order_lines": _schema(
        ("order_id", LongType()),
        ("paid_at", TimestampNTZType()),
        ("channel", StringType()),
        ("is_delivered", StringType()),
        ("is_gift", StringType()),
        ("sku_id", LongType()),
        ("units", IntegerType()),
    ),
    # Social-channel lines attributed to members, dated by day.
    "social_sales": _schema(
        ("member_id", LongType()),
        ("sale_date", DateType()),
        ("order_id", LongType()),
        ("sku_id", LongType()),
        ("units", IntegerType()),
        ("list_amount", MONEY),
        ("is_member", IntegerType()),
        ("registered_on", DateType()),
        ("store_id", StringType()),
    ),
    # Order headers, one or more per order, with the delivery city.
    "order_headers": _schema(
        ("order_id", LongType()),
        ("city", StringType()),
        ("paid_at", TimestampNTZType()),
    ),
    "members": _schema(
        ("member_id", LongType()),
        ("gender_code", IntegerType()),
        ("birthday", DateType()),
        ("has_kid", IntegerType()),
        ("joined_at", TimestampNTZType()),
    ),
    # Account bindings of members; several per shopper.
    "member_bindings": _schema(
        ("id_value", StringType()),
        ("id_type", StringType()),
        ("channel", StringType()),
        ("bound_at", TimestampNTZType()),
    ),
    "member_relatives": _schema(
        ("member_id", LongType()),
        ("person_type", IntegerType()),
        ("relative_birthday", DateType()),
    ),
    # Orders of known resellers; ids written with thousands separators.
    "watchlist_orders": _schema(
        ("raw_order_id", StringType()),
        ("reason", StringType()),
    ),
    "fiscal_calendar": _schema(
        ("cal_date", DateType()),
        ("fiscal_year", IntegerType()),
        ("fiscal_month", IntegerType()),
        ("fiscal_week", IntegerType()),
    ),
    "products": _schema(
        ("sku_id", LongType()),
        ("product_line", StringType()),
        ("sku_name", StringType()),
        ("retail_price", MONEY),
        ("marketplace_launch", DateType()),
        ("brand_store_launch", DateType()),
        ("family_store_launch", DateType()),
    ),
    # Curated SKU lists: 'adult' (audience) and 'focus' (with a date window).
    "sku_lists": _schema(
        ("list_name", StringType()),
        ("sku_id", StringType()),
        ("start_date", DateType()),
        ("end_date", DateType()),
    ),
    "cities": _schema(
        ("city", StringType()),
        ("city_tier", StringType()),
        ("city_type", StringType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one table: new Parquet files under its path arrive as rows.

    The path is given as a glob so that a table stored as one file and a table
    stored as a folder of part files stream alike.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(data_dir, name) + "*")


class SalesTables:
    """Lazy access to the tables of one data folder.

    Each attribute read returns a fresh DataFrame, so a table can be joined to
    itself without ambiguous column references.  ``overrides`` replaces named
    tables with given DataFrames (staged rows of a stream, for example); an
    override is returned with its columns in the table's schema order.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, overrides: dict[str, DataFrame] | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            if name in self.overrides:
                return self.overrides[name].select(*[f.name for f in SCHEMAS[name].fields])
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

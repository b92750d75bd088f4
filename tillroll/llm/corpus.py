"""What the corpus operators share: reading tables, cutting lineage, global order."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the same rows even when executors are lost meanwhile.
    Spark deletes the files once the result is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run's files, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


# Whether a query's shuffle files are removed when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders that the running block of ``temporary_tables`` will remove.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def stored(df: DataFrame, job: str, keep: bool = False) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back: compact, and
    later steps read only the columns they need."""
    folder = scratch_folder(df.sparkSession, job)
    df.write.parquet(folder)
    if not keep and _temporary.get() is not None:
        _temporary.get().append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove at the end what ``stored`` wrote in this block, but for what it was to keep.

    Only folders that this very block wrote are removed.  Within the block, Spark removes
    the shuffle files of each query once it has ended.  Otherwise they stay until the
    driver collects its garbage, and a job of many short steps piles them up.
    """
    token, before = _temporary.set([]), spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
        for folder in _temporary.get():
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        _temporary.reset(token)


def told_apart(docs: DataFrame, key: str) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that is different in every row.

    That is ``key`` itself if no row lacks or repeats it.  Otherwise the rows get numbers,
    and are stored so that these never change.
    """
    doubtful = docs.groupBy(key).agg(F.count("*").alias("rows")).where(F.col(key).isNull() | (F.col("rows") > 1))
    if doubtful.isEmpty():
        return docs, key
    row = free_name(docs, "row")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered", keep=True), row


# Bits of a member filter.  It is stored in pieces of 32,768 bits, so its size is at
# most 4,096 pieces of 4 KB.
FILTER_BITS = 2**27


def filter_bits(members: int) -> int:
    """The bits of a filter that flags one in 16 other rows, or more if it would pass ``FILTER_BITS``."""
    return min(FILTER_BITS, 2 ** max(20, (16 * members - 1).bit_length()))


def with_member_flag(
    df: DataFrame, keys: list[str], members: DataFrame, flag: str, bits: int = FILTER_BITS
) -> DataFrame:
    """Add ``flag``, which is true for every row whose ``keys`` occur in ``members``.

    The keys of ``members`` are hashed into a bitmap of ``bits``, at most 16 MB,
    that is sent to all tasks; so the rows of ``df`` are not shuffled.  Other
    rows may be flagged too, the more so the more members there are.
    """
    bit = F.pmod(F.xxhash64(*keys), F.lit(bits)) + 1
    bitmap = (
        members.select(bit.alias("_bit"))
        .groupBy(F.bitmap_bucket_number("_bit").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits"))
    )
    byte = F.hex(F.substring("_bits", F.expr("cast(_at div 8 + 1 as int)"), F.lit(1)))
    return (
        df.withColumns({"_bucket": F.bitmap_bucket_number(bit), "_at": F.bitmap_bit_position(bit)})
        .join(F.broadcast(bitmap), "_bucket", "left")
        .withColumn(
            flag,
            F.coalesce(
                F.getbit(F.conv(byte, 16, 10).cast("int"), F.expr("cast(_at % 8 as int)")) == 1,
                F.lit(False),
            ),
        )
        .drop("_bucket", "_at", "_bits")
    )


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def in_global_order(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` dealt by ranges of ``keys``, with its range number as column ``part``.

    The range bounds come from a sample that Spark takes, so the result is
    settled: every later read sees the same parts.
    """
    dealt = df.repartitionByRange(*[F.col(k) for k in keys])
    return settled(dealt.withColumn("part", F.spark_partition_id()))


def with_running_totals(df: DataFrame, keys: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add to each row the totals of all rows before it in the order of ``keys``.

    ``sums`` maps a name to what is added up; the row gets ``<name>_before`` and
    the total of all rows ``<name>_total``.  Each part is summed on its own, and
    the parts' totals, one row a part, give each part its start.  No task sees
    more than its part.
    """
    parts = in_global_order(df.withColumns({f"{n}_value": c for n, c in sums.items()}), keys)
    totals = parts.groupBy("part").agg(*[F.sum(f"{n}_value").alias(n) for n in sums])
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    starts = totals.select(
        "part",
        *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_start") for n in sums],
        *[F.sum(n).over(everything).alias(f"{n}_total") for n in sums],
    )
    inside = Window.partitionBy("part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    # One row a part: its size is bounded by the number of partitions.
    return (
        parts.withColumns(
            {f"{n}_inside": F.coalesce(F.sum(f"{n}_value").over(inside), F.lit(0)) for n in sums}
        )
        .join(F.broadcast(starts), "part")
        .withColumns({f"{n}_before": F.col(f"{n}_start") + F.col(f"{n}_inside") for n in sums})
        .drop("part", *[f"{n}_{x}" for n in sums for x in ("value", "inside", "start")])
    )

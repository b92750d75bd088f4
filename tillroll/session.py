"""Session settings and the shared folder for checkpoints and stream state."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import SparkSession

# Settings the queries are tuned for.  Adaptive execution re-plans joins and
# partition counts from real shuffle sizes, converts a join to a broadcast only
# when the measured side is below the threshold, and splits skewed join
# partitions (one reseller shopper can hold a large share of all lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.exchange.reuse": "true",
    # State of streaming queries that need it lives in RocksDB on local disk with
    # changelog checkpoints, not in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(
    input_bytes: int,
    shuffled_fraction: float = 0.25,
    partition_bytes: int = 256 * 1024 * 1024,
    minimum: int = 8,
    maximum: int = 200_000,
) -> int:
    """Shuffle partition count for an input of ``input_bytes``.

    Column pruning and map-side aggregation leave a fraction of the scanned
    bytes to shuffle; partitions are sized to ``partition_bytes`` of that.
    AQE coalesces partitions that come out smaller.
    """
    wanted = math.ceil(input_bytes * shuffled_fraction / partition_bytes)
    return max(minimum, min(maximum, wanted))


def size_for_input(spark: SparkSession, input_bytes: int) -> int:
    """Set the shuffle partition count (and AQE's starting count) for the input size."""
    n = shuffle_partitions_for(input_bytes)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(n))
    return n


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stream progress and lineage cuts.

    Taken from ``spark.checkpoint.dir`` as the cluster sets it.  When that is
    unset, state goes under the session's warehouse folder, which is the
    shared table store of the cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            # Sessions without a local SparkContext (Spark Connect) have no such setting.
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_tillroll_state"
    return root.rstrip("/")


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job's state, keyed by its input so inputs never mix."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{job}/{digest}"

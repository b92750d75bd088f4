"""A result table that a stream extends batch by batch, merged as it grows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def folders_up_to(batch_id: int) -> list[int]:
    """The batches whose folders together hold all rows of batches 0 to ``batch_id``.

    Folder N also holds the batches before it, back to the last multiple of the
    largest power of two that divides N + 1.  So there is one folder per binary
    one of ``batch_id + 1``, whatever the number of batches.
    """
    found, end = [], batch_id + 1
    while end > 0:
        found.append(end - 1)
        end &= end - 1
    return found


class BatchTable:
    """Rows of all batches so far, reduced by ``merge`` whenever folders are joined.

    ``merge`` must give the same result whether it sees rows at once or merged in
    parts, as sums, minimums and distinct rows do.  A batch writes only its own
    folder, from folders that stay until the next batch begins, so a replayed batch
    changes nothing.  Folders that this object wrote are removed once a later,
    completed batch holds their rows.  With a ``partition`` column, each folder is split
    by it, and a filter on it reads only the matching part.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame],
        partition: str | None = None,
    ):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge
        self.partition = partition
        self.written: set[int] = set()

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/through={batch_id}"

    def _rows(self, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            fields = StructType.fromDDL(self.schema)
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
        reader = self.spark.read.schema(self.schema)
        if self.partition:
            reader = reader.option("basePath", self.path)  # also finds the batch as a column
        rows = reader.parquet(*[self._folder(b) for b in batch_ids])
        return rows.select(*StructType.fromDDL(self.schema).names)

    def _files(self):
        """The file system of the table and its root, in Hadoop's API."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return root.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), root

    def before(self, batch_id: int) -> DataFrame:
        """The rows of all batches before this one, not merged across folders."""
        return self._rows(folders_up_to(batch_id - 1))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, together with the folders that it replaces."""
        self._remove_replaced(batch_id - 1)
        kept = folders_up_to(batch_id)
        joined = [b for b in folders_up_to(batch_id - 1) if b not in kept]
        merged = self.merge(self._rows(joined).unionByName(rows))
        if self.partition:
            # Few files for each value, and more than one task for a value with many rows.
            merged = merged.hint("rebalance", self.partition)
        writer = merged.write.mode("overwrite")
        (writer.partitionBy(self.partition) if self.partition else writer).parquet(self._folder(batch_id))
        self.written.add(batch_id)

    def _remove_replaced(self, batch_id: int) -> None:
        """Remove this object's folders that are not needed to read up to ``batch_id``."""
        files, _ = self._files()
        for old in self.written - set(folders_up_to(batch_id)):
            files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(self._folder(old)), True)
            self.written.discard(old)

    def current(self) -> DataFrame:
        """The merged rows of all completed batches."""
        files, root = self._files()
        names = [s.getPath() for s in files.listStatus(root)] if files.exists(root) else []
        done = [
            int(p.getName().split("=")[1])
            for p in names
            if files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))
        ]
        return self.merge(self._rows(folders_up_to(max(done, default=-1))))


def summed(keys: list[str], sums: dict[str, str]) -> Callable[[DataFrame], DataFrame]:
    """A merge that adds up the columns of ``sums``, each cast to the type named there."""
    return lambda rows: rows.groupBy(*keys).agg(
        *[F.sum(name).cast(kind).alias(name) for name, kind in sums.items()]
    )

"""Writing results as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def table_location(df: DataFrame, name: str) -> str:
    """Folder of table ``name`` under the session's warehouse (``db.t`` -> ``db.db/t``)."""
    warehouse = df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/")
    parts = name.split(".")
    folder = "/".join([f"{p}.db" for p in parts[:-1]] + [parts[-1]])
    return f"{warehouse}/{folder}"


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table ``name`` with the rows of ``df`` and return it.

    The table is stored as Parquet at its own folder under the warehouse, so a
    rerun replaces the earlier copy even when the catalog entry of that copy
    is gone.  Executors write the files and the driver commits them.
    """
    writer = df.write.mode("overwrite").format("parquet").option("path", table_location(df, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)

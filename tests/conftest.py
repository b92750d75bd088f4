"""Shared Spark session and data folders for the tests.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tillroll.session import apply_recommended_conf


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillroll-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(session)
    session.conf.set("spark.sql.shuffle.partitions", "8")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def table_dir(spark, tmp_path):
    """Write literal rows as a complete set of tables and return the folder.

    Tables not given are written empty, so any query can run on the result.
    """
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tillroll.sources.tables import SCHEMAS, table_path

    arrow_types = {
        "bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32(),
        "timestamp_ntz": pa.timestamp("us"), "decimal(18,2)": pa.decimal128(18, 2),
    }

    def write(**tables):
        folder = tmp_path / "tables"
        folder.mkdir(exist_ok=True)
        for name, schema in SCHEMAS.items():
            rows = tables.get(name, [])
            arrow_schema = pa.schema(
                [(f.name, arrow_types[f.dataType.simpleString()]) for f in schema.fields]
            )
            columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
            table = pa.table(
                [pa.array(list(c), type=arrow_schema.field(i).type) for i, c in enumerate(columns)],
                schema=arrow_schema,
            )
            pq.write_table(table, table_path(str(folder), name))
        return str(folder)

    return write

"""Run DuckDB SQL in DuckDB over the same Parquet tables and compare rows."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import duckdb

from tillroll.sources.tables import SCHEMAS, table_path


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, float):
        return repr(round(v, 6))
    return str(v)


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    cols, expected = duckdb_rows(sql, data_dir)
    actual = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == cols, f"columns {spark_df.columns} != {cols}"
    got, want = normalized(actual), normalized(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )


def sort_key(values):
    """Ascending order with NULLs last."""
    return tuple((v is None, v if v is not None else 0) for v in values)

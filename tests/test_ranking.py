"""The skew-safe numbering equals a plain per-key sort, also for a hot key."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.plans import lifecycle
from tillroll.operators.ranking import number_within


def _expected(rows):
    by_key = {}
    for key, t, oid in rows:
        by_key.setdefault(key, []).append((t is None, t if t is not None else 0, oid))
    out = {}
    for key, items in by_key.items():
        for rank, (_, _, oid) in enumerate(sorted(items), start=1):
            out[(key, oid)] = rank
    return out


def test_number_within_matches_brute_force_with_hot_key(spark):
    rng = random.Random(7)
    rows = []
    oid = 0
    # One hot key with a large share of all rows, many small keys, tied and NULL times.
    for _ in range(4000):
        oid += 1
        rows.append(("hot", rng.choice([None] + list(range(300))), oid))
    for k in range(300):
        for _ in range(rng.randint(1, 6)):
            oid += 1
            rows.append((f"k{k}", rng.choice([None, 1, 2, 3, 5, 8]), oid))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, t int, order_id long")
    ranked = number_within(df, ["key"], F.expr("t div 10"), ["t", "order_id"], "rnk")
    got = {(r.key, r.order_id): r.rnk for r in ranked.collect()}
    assert got == _expected(rows)


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("query,buyer", [
    (lifecycle.marketplace_order_sequence, "shopper_id"),
    (lifecycle.social_order_sequence, "member_id"),
])
def test_order_ranks_equal_a_plain_row_number(spark, query, buyer, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranked = query(spark, os.path.join(data_root(), "sf0.1"))
        plain = F.row_number().over(
            Window.partitionBy(buyer).orderBy(F.col("order_time").asc_nulls_last(), "order_id")
        )
        result = ranked.withColumn("plain", plain).agg(
            F.count("*").alias("rows"), F.sum((F.col("plain") != F.col("order_rank")).cast("int")).alias("wrong")
        ).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert result["rows"] > 1000 and result["wrong"] == 0


def test_null_keys_and_times_are_numbered(spark):
    df = spark.createDataFrame(
        [(None, 2, 1), (None, None, 2), (None, 1, 3), ("a", None, 4)], "key string, t int, order_id long"
    )
    ranked = number_within(df, ["key"], F.col("t"), ["t", "order_id"], "rnk")
    assert {(r.order_id, r.rnk) for r in ranked.collect()} == {(3, 1), (1, 2), (2, 3), (4, 1)}

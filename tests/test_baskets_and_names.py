"""Item pairs, misspelt city names and repurchase scores, on small made-up rows and held-out days."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tests.rows import line
from tillroll.operators.baskets import pair_counts
from tillroll.operators.names import match_names
from tillroll.plans import baskets, city_reports, repurchase


@pytest.mark.parametrize("block", [2, 7, 64])
def test_pairs_of_large_and_small_baskets(spark, block):
    rng = random.Random(block)
    rows = [sorted(rng.sample(range(90), rng.choice([0, 1, 2, 3, 8, 60]))) for _ in range(40)]
    expected = Counter(pair for row in rows for pair in combinations(row, 2))
    found = pair_counts(spark.createDataFrame([(r,) for r in rows], "items array<long>"), block=block)
    assert {(r.a, r.b): r.baskets for r in found.collect()} == expected


def test_lift_by_hand(spark, table_dir):
    """Four baskets: {1, 2}, {1, 2}, {1}, {3}.  1 and 2 share two; by chance they'd share 1.5."""
    lines = [(1, 1), (1, 2), (1, 2), (2, 2), (2, 1), (3, 1), (4, 3)]
    data = table_dir(order_lines=[line(order_id=o, sku_id=s, shopper_id=None) for o, s in lines] + [
        line(order_id=4, sku_id=1, is_gift_by_value="Y"), line(order_id=4, sku_id=2, paid_price=Decimal("58.99")),
    ])
    assert [tuple(r) for r in baskets.skus_bought_together(spark, data).collect()] == [(1, 2, 2, 3, 2, 2 * 4 / 6)]
    assert baskets.skus_bought_together(spark, table_dir()).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def nearest(name: str, listed: set[str]):
    by_distance = {}
    for entry in listed:
        by_distance.setdefault(edits(name.strip(), entry.strip()), set()).add(entry)
    low = min(by_distance, default=9)
    if low > 1:
        return None, 0, None
    return low, len(by_distance[low]), min(by_distance[low]) if len(by_distance[low]) == 1 else None


def test_names_equal_brute_force(spark):
    rng = random.Random(9)
    names = {"".join(rng.choices("上海北京ab市", k=rng.randint(0, 4))) + rng.choice(["", "", " ", "　"]) for _ in range(300)}
    listed = {"".join(rng.choices("上海北京ab市", k=rng.randint(0, 4))) + rng.choice(["", "", " "]) for _ in range(60)}
    found = match_names(
        spark.createDataFrame([(n,) for n in names], "name string"),
        spark.createDataFrame([(n,) for n in [*listed, *listed, None]], "city string"), "name", "city",
    )
    expected = {n: nearest(n, listed) for n in names}
    assert {r.name: (r.distance, r.candidates, r.matched) for r in found.collect()} == {
        n: e for n, e in expected.items() if e[1]
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unlisted_cities_of_the_data(spark, folder):
    data = os.path.join(data_root(), folder)
    listed = set(pq.read_table(f"{data}/cities.parquet")["city"].to_pylist()) - {None}
    headers = pq.read_table(f"{data}/order_headers.parquet").to_pylist()
    orders = {}
    for h in headers:
        if h["paid_at"] and h["paid_at"] < datetime(2024, 2, 21) and h["city"] is not None and h["city"] not in listed:
            orders.setdefault(h["city"], set()).add(h["order_id"])
    found = city_reports.city_name_matches(spark, data).collect()
    assert {r.delivery_city: tuple(r)[1:] for r in found} == {
        city: (len(ids - {None}), *nearest(city, listed)) for city, ids in orders.items()
    }


def test_scores_hold_for_the_days_after_the_cutoff(spark):
    data = os.path.join(data_root(), "sf0.1")
    scores = {r.shopper_id: (r.orders, r.score) for r in repurchase.repurchase_scores(spark, data).collect()}
    lines = pq.read_table(f"{data}/order_lines.parquet").to_pandas()
    history = lines[
        (lines.channel == "marketplace") & (lines.is_delivered == "Y") & (lines.is_gift == "N") & (lines.paid_price >= 59)
        & (lines.list_price > 0) & lines.shopper_id.notna() & (lines.is_member == 1)
    ]
    before = history[history.paid_at < "2024-02-21"]
    assert {s: n for s, (n, _) in scores.items()} == before.groupby("shopper_id").order_id.nunique().to_dict()
    again = set(history[(history.paid_at >= "2024-02-21") & (history.paid_at < "2024-04-01")].shopper_id) & set(scores)
    assert len(again) >= 100
    assert abs(sum(s for _, s in scores.values()) - len(again)) <= 0.4 * len(again)

    def area(which: int) -> float:
        """Share of pairs in which the shopper who came back has the higher value."""
        values = sorted((v[which], s in again) for s, v in scores.items())
        below = wins = 0
        at = 0
        while at < len(values):
            end = at
            while end < len(values) and values[end][0] == values[at][0]:
                end += 1
            back = sum(b for _, b in values[at:end])
            wins += back * (below + (end - at - back) / 2)
            below += end - at - back
            at = end
        return wins / (below * len(again))

    assert area(1) >= area(0) - 0.03


def test_scores_use_no_line_from_the_cutoff_on(spark, table_dir):
    cutoff = date(2024, 2, 21)
    old = [line(order_id=i, shopper_id=f"s{i % 5}", paid_at=datetime(2023, 3, 1) + timedelta(days=9 * i)) for i in range(35)]
    late = [line(order_id=100 + i, shopper_id="s1", paid_at=datetime.combine(cutoff, datetime.min.time())) for i in range(9)]
    one = sorted(map(tuple, repurchase.repurchase_scores(spark, table_dir(order_lines=old)).collect()))
    assert one == sorted(map(tuple, repurchase.repurchase_scores(spark, table_dir(order_lines=old + late)).collect()))
    assert len(one) == 5 and all(0 <= score <= 1 for _, _, score in one)
    assert repurchase.repurchase_scores(spark, table_dir()).count() == 0

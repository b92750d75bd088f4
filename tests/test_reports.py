"""Report behaviour the row comparison does not see: order, storage, estimates
and plan shape."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest
from pyspark.sql import functions as F

from tests.oracle_support import sort_key
from tillroll.plans import (
    audits, city_reports, facts, lifecycle, marts, member_reports, members, product_reports, social,
)

SORTED = [
    (product_reports.sales_fy_by_line, ["period_fy", "product_line"]),
    (product_reports.sales_ytd_by_line, ["period_ytd", "product_line"]),
    (product_reports.sales_fy_by_focus_sku, ["period_fy", "sku_id"]),
    (product_reports.sales_ytd_by_focus_sku, ["period_ytd", "sku_id"]),
    (product_reports.sales_fy_by_audience, ["period_fy", "adult_flag"]),
    (product_reports.sales_ytd_by_audience, ["period_ytd", "adult_flag"]),
    (product_reports.sales_fy_total, ["period_fy"]),
    (product_reports.sales_ytd_total, ["period_ytd"]),
    (city_reports.sales_fy_by_city_type, ["period_fy", "city_type"]),
    (city_reports.sales_ytd_by_city_type, ["period_ytd", "city_type"]),
    (city_reports.sales_fy_by_city, ["period_fy", "city_type", "delivery_city"]),
    (city_reports.sales_ytd_by_city, ["period_ytd", "city_type", "delivery_city"]),
]


@pytest.mark.parametrize("query,keys", SORTED, ids=[q.__name__ for q, _ in SORTED])
def test_reports_return_sorted_rows(spark, sf001, query, keys):
    rows = query(spark, sf001).collect()
    assert rows, "report is empty"
    seen = [tuple(r[k] for k in keys) for r in rows]
    assert seen == sorted(seen, key=sort_key)
    assert len(set(seen)) == len(seen)


def test_reports_add_up(spark, sf001):
    checks = audits.report_consistency_check(spark, sf001).collect()
    assert len(checks) == 12 and all(r.ok for r in checks)


def test_combined_reports_replace_their_table(spark, sf001):
    first = product_reports.product_sales_reports(spark, sf001, table="combined_reports_check")
    n = first.count()
    again = product_reports.product_sales_reports(spark, sf001, table="combined_reports_check")
    assert again.count() == n
    single = product_reports.sales_fy_by_line(spark, sf001).collect()
    stored = again.where(F.col("report") == "fy_by_line").collect()
    assert sorted((r.period_fy, r.product_line, r.total_sales) for r in single if r.product_line) == sorted(
        (r.period, r.dim, r.total_sales) for r in stored if r.dim
    )


def test_distinct_shopper_estimate_within_five_percent(spark, sf001):
    est = {r.period: r.shoppers_estimate for r in product_reports.approx_distinct_shoppers_by_period(spark, sf001).collect()}
    fact = facts.product_sales_fact(spark, sf001)
    exact = {}
    for col, periods in (("period_fy", ("2022_fy", "2023_fy")), ("period_ytd", ("2023_ytd", "2024_ytd"))):
        for r in fact.where(F.col(col).isin(*periods)).groupBy(col).agg(F.countDistinct("shopper_id").alias("n")).collect():
            exact[r[0]] = r.n
    assert set(est) == set(exact)
    for period, n in exact.items():
        assert abs(est[period] - n) <= 0.05 * n


def _is_query(fn) -> bool:
    """Queries take (spark, data_dir, ...) and are defined in their plans module."""
    try:
        params = list(inspect.signature(fn).parameters)
    except (TypeError, ValueError):
        return False
    return params[:2] == ["spark", "data_dir"]


ALL_QUERIES = [
    getattr(module, name)
    for module in (facts, product_reports, city_reports, lifecycle, member_reports, members, social, audits, marts)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and _is_query(getattr(module, name))
    and not name.startswith(("rebuild_",))
    and name not in ("product_sales_reports", "city_sales_reports")
]


def test_every_registered_area_has_queries():
    assert len(ALL_QUERIES) >= 60


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("query", ALL_QUERIES, ids=[q.__name__ for q in ALL_QUERIES])
def test_plans_stay_in_the_jvm_without_cross_products(spark, sf001, query):
    df = query(spark, sf001)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    for word in FORBIDDEN:
        assert word not in plan, f"{query.__name__} plan contains {word}"
    assert "Scan parquet" in plan


def test_shuffle_partitions_scale_with_input():
    from tillroll.session import shuffle_partitions_for

    assert shuffle_partitions_for(10 * 1024**2) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 102_400
    assert shuffle_partitions_for(10 * 1024**5) == 200_000

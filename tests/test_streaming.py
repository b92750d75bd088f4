"""Streaming jobs: input arriving in pieces, restarts, and late headers."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tests.oracle_support import assert_same_rows
from tillroll.plans import (
    city_reports_sql,
    lifecycle_sql,
    marts_sql,
    product_reports,
    product_reports_sql,
)
from tillroll.settings import STANDARD
from tillroll.sources.tables import SCHEMAS, table_path
from tillroll.streaming import city_sales, first_payment, member_mart, order_sequence, sales_ytd
from tillroll.streaming.batches import BatchTable, summed
from tillroll.streaming.jobs import JobPaths, run_to_end


@pytest.fixture(params=["sf0.01"])
def feed(request, tmp_path):
    """A data folder whose tables are folders of part files, filled step by step."""
    source = os.path.join(data_root(), request.param)
    if not os.path.isdir(source):
        pytest.skip(f"no {request.param} folder")
    folder = tmp_path / "feed"
    folder.mkdir()
    for name in SCHEMAS:
        (folder / f"{name}.parquet").mkdir()

    def add(name: str, part: int, parts: int, order_by: str | None = None, fixed: bool = False):
        table = pq.read_table(table_path(source, name))
        if fixed:
            pq.write_table(table, str(folder / f"{name}.parquet" / "part-0.parquet"))
            return
        if order_by:
            table = table.sort_by([(order_by, "ascending")])
        n = table.num_rows
        lo, hi = n * part // parts, n * (part + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), str(folder / f"{name}.parquet" / f"part-{part}.parquet"))

    def fixed_tables(*names):
        for name in names:
            add(name, 0, 1, fixed=True)

    return str(folder), add, fixed_tables, source


@pytest.mark.parametrize("feed", ["sf0.01", "odd"], indirect=True)
def test_ytd_totals_survive_a_restart(spark, feed, tmp_path):
    folder, add, fixed_tables, source = feed
    fixed_tables("products", "fiscal_calendar", "sku_lists")
    add("order_lines", 0, 3, "updated_at")
    add("order_lines", 1, 3, "updated_at")
    paths = JobPaths(str(tmp_path / "cp"), str(tmp_path / "out"))
    run_to_end(sales_ytd.start_ytd_totals(spark, folder, paths, max_files_per_trigger=1))
    add("order_lines", 2, 3, "updated_at")
    run_to_end(sales_ytd.start_ytd_totals(spark, folder, paths, max_files_per_trigger=1))
    run_to_end(sales_ytd.start_ytd_totals(spark, folder, paths, max_files_per_trigger=1))
    assert_same_rows(sales_ytd.read_ytd_totals(spark, paths.table), product_reports_sql.SALES_YTD_TOTAL, source)


def test_first_payment_takes_earlier_late_rows(spark, feed, tmp_path):
    folder, add, fixed_tables, source = feed
    # Newest payments first, so later files carry earlier times.
    lines = pq.read_table(table_path(source, "order_lines"))
    lines = lines.sort_by([("paid_at", "descending")])
    half = lines.num_rows // 2
    pq.write_table(lines.slice(0, half), os.path.join(folder, "order_lines.parquet", "part-0.parquet"))
    add("b2b_order_lines", 0, 2)
    paths = JobPaths(str(tmp_path / "cp"), str(tmp_path / "out"))
    run_to_end(first_payment.start_first_payment(spark, folder, paths))
    pq.write_table(lines.slice(half), os.path.join(folder, "order_lines.parquet", "part-1.parquet"))
    add("b2b_order_lines", 1, 2)
    run_to_end(first_payment.start_first_payment(spark, folder, paths, max_files_per_trigger=1))
    assert_same_rows(first_payment.read_first_payment(spark, paths.table), lifecycle_sql.SOCIAL_FIRST_PAYMENT, source)


@pytest.mark.parametrize("feed", ["sf0.01", "odd"], indirect=True)
def test_city_totals_restate_when_headers_arrive_late(spark, feed, tmp_path):
    folder, add, fixed_tables, source = feed
    fixed_tables("cities", "fiscal_calendar")
    add("order_lines", 0, 2, "updated_at")
    add("order_lines", 1, 2, "updated_at")
    paths = JobPaths(str(tmp_path / "cp"), str(tmp_path / "out"))
    run_to_end(city_sales.start_city_fy_totals(spark, folder, paths))
    before = {r.city_type for r in city_sales.read_city_fy_totals(spark, paths.table).collect()}
    assert before == {"4_others"}
    add("order_headers", 0, 2, "paid_at")
    run_to_end(city_sales.start_city_fy_totals(spark, folder, paths, max_files_per_trigger=1))
    add("order_headers", 1, 2, "paid_at")
    run_to_end(city_sales.start_city_fy_totals(spark, folder, paths, max_files_per_trigger=1))
    assert_same_rows(
        city_sales.read_city_fy_totals(spark, paths.table), city_reports_sql.SALES_FY_BY_CITY_TYPE, source
    )


def test_batch_table_keeps_few_folders_and_replays_change_nothing(spark, tmp_path):
    path = str(tmp_path / "table")

    def table():
        return BatchTable(spark, path, "k string, n bigint", summed(["k"], {"n": "bigint"}))

    def rows(batch_id):
        return spark.range(1).selectExpr(f"'k{batch_id % 2}' k", f"cast({batch_id} as bigint) n")

    running = table()
    assert running.current().count() == 0
    for batch_id in range(12):
        running.add(rows(batch_id), batch_id)
        assert len(os.listdir(path)) <= 2 * (batch_id + 2).bit_length()
    expected = [("k0", 0 + 2 + 4 + 6 + 8 + 10), ("k1", 1 + 3 + 5 + 7 + 9 + 11)]
    assert sorted(map(tuple, running.current().collect())) == expected
    # The last batch again, as after a restart.
    table().add(rows(11), 11)
    assert sorted(map(tuple, table().current().collect())) == expected


@pytest.mark.parametrize("feed", ["sf0.01", "odd"], indirect=True)
@pytest.mark.parametrize("direction", ["ascending", "descending"])
def test_order_ranks_follow_late_lines(spark, feed, tmp_path, direction):
    """Newest payments first, or oldest first, and a restart between: the ranks are the same."""
    folder, _, _, source = feed
    lines = pq.read_table(table_path(source, "order_lines")).sort_by([("paid_at", direction)])
    paths = JobPaths(str(tmp_path / "cp"), str(tmp_path / "out"))

    def arrive(part: int, parts: int = 5):
        piece = lines.take(list(range(part, lines.num_rows, parts)) if part == 2 else [
            i for i in range(lines.num_rows * part // parts, lines.num_rows * (part + 1) // parts)
        ])
        pq.write_table(piece, os.path.join(folder, "order_lines.parquet", f"part-{part}.parquet"))

    for parts in ([0, 1], [2, 3], [4], []):  # part 2 is a cross-section, the lines of which arrive twice
        for part in parts:
            arrive(part)
        run_to_end(order_sequence.start_order_sequence(spark, folder, paths, max_files_per_trigger=1, buckets=8))
    arrive_rest = lines.slice(lines.num_rows * 2 // 5, lines.num_rows // 5 + 1)
    pq.write_table(arrive_rest, os.path.join(folder, "order_lines.parquet", "part-9.parquet"))
    run_to_end(order_sequence.start_order_sequence(spark, folder, paths, buckets=8))
    assert_same_rows(
        order_sequence.read_order_sequence(spark, paths.table), lifecycle_sql.MARKETPLACE_ORDER_SEQUENCE, source
    )


def test_late_line_moves_an_order_to_an_earlier_day(spark):
    """Only the day that the order leaves and the day that it joins are restated."""
    rows = "shopper_id string, pay_day date, order_id long, order_time timestamp_ntz, day_rank int, batch long, bucket int"
    stored = spark.createDataFrame([
        ("s", date(2023, 5, d), order, datetime(2023, 5, d, hour), rank, 0, 1)
        for d, order, hour, rank in [(1, 1, 9, 1), (2, 2, 9, 1), (2, 3, 10, 2), (4, 4, 9, 1), (6, 6, 9, 1)]
    ], rows)
    fresh = spark.createDataFrame([
        ("s", 4, datetime(2023, 5, 2, 9)), ("s", 1, datetime(2023, 5, 3)), ("s", 2, datetime(2023, 5, 2, 9)),
    ], "shopper_id string, order_id long, order_time timestamp_ntz")
    found = order_sequence.restated_days(fresh, stored)
    assert sorted(((r.pay_day.day, r.order_id or 0, r.day_rank) for r in found.collect())) == [
        (2, 2, 1), (2, 3, 3), (2, 4, 2), (4, 0, None)
    ]


@pytest.mark.parametrize("feed", ["sf0.001"], indirect=True)
def test_member_mart_restates_shoppers_on_late_lines(spark, feed, tmp_path):
    folder, add, fixed_tables, source = feed
    fixed_tables("products", "fiscal_calendar", "sku_lists", "member_bindings", "order_headers",
                 "cities", "members", "member_relatives", "watchlist_orders")
    for part in range(2):
        add("order_lines", part, 3, "updated_at")
    paths = JobPaths(str(tmp_path / "cp"), str(tmp_path / "out"))
    run_to_end(member_mart.start_member_mart(spark, folder, paths, buckets=8, max_files_per_trigger=1))
    add("order_lines", 2, 3, "updated_at")
    run_to_end(member_mart.start_member_mart(spark, folder, paths, buckets=8, max_files_per_trigger=1))
    assert_same_rows(member_mart.read_member_mart(spark, paths.table), marts_sql.MARKETPLACE_MEMBER_MART, source)


def test_member_mart_restates_everyone_on_a_shoppers_other_orders(spark, table_dir, tmp_path):
    """a and b share order 1; then an earlier order 2 of b arrives and moves b's ranks."""
    def line(order, shopper, day):
        paid = datetime(2023, 5, day, 12)
        return (order, str(order), shopper, 7, 1, "marketplace", paid, 5, 1, Decimal(100),
                Decimal(100), Decimal(100), "Y", "N", "N", paid)

    folder = table_dir(order_lines=[line(1, "a", 10), line(1, "b", 10)])
    paths = JobPaths(str(tmp_path / "cp"), str(tmp_path / "out"))
    run_to_end(member_mart.start_member_mart(spark, folder, paths, buckets=64))
    late = table_dir(order_lines=[line(2, "b", 3)])
    # A new file beside the first one, as the stream reads order_lines.parquet*.
    os.rename(table_path(late, "order_lines"), table_path(late, "order_lines") + ".late")
    run_to_end(member_mart.start_member_mart(spark, folder, paths, buckets=64))
    rows = member_mart.read_member_mart(spark, paths.table).collect()
    ranks = sorted((r.shopper_id, r.order_id, r.order_rank) for r in rows)
    assert ranks == [("a", 1, 1), ("a", 1, 2), ("b", 1, 1), ("b", 1, 2), ("b", 2, 1)]


def test_other_settings_start_afresh(spark, sf0001):
    raised = replace(STANDARD, price_floor=Decimal(2000))
    for settings in (STANDARD, raised):
        streamed = sales_ytd.stream_sales_ytd_total(spark, sf0001, settings).collect()
        assert streamed == product_reports.sales_ytd_total(spark, sf0001, settings).collect()

"""Report amounts worked out by hand on small literal tables (all rows are made up for the tests).

Each line has an amount of its own, so that a sum tells which lines it holds.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.rows import b2b, binding, fiscal_calendar, line, member, product
from tests.rows import social as social_row
from tillroll.plans import audits, city_reports, lifecycle, marts, member_reports, product_reports, social
from tillroll.settings import STANDARD


def sale(order_id: int, day: tuple[int, int, int], amount: int, **kw) -> tuple:
    return line(order_id=order_id, paid_at=datetime(*day, 9), list_amount=Decimal(amount), **kw)


def rows(df, *columns) -> set[tuple]:
    found = [tuple(int(v) if isinstance(v, Decimal) else v for v in (r[c] for c in columns)) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture()
def two_years(table_dir) -> str:
    return table_dir(
        fiscal_calendar=fiscal_calendar(),
        products=[product(sku_id=10, product_line="Harbor"), product(sku_id=11, product_line="Meadow")],
        sku_lists=[("adult", "11", None, None), ("focus", "10", date(2023, 1, 2), date(2023, 1, 31))],
        cities=[("Alpha", "Tier 1", "1_core")],
        order_headers=[(1, "Alpha", datetime(2023, 1, 10)), (3, "Alpha", datetime(2024, 1, 10))],
        order_lines=[
            sale(1, (2023, 1, 10), 100),
            sale(2, (2023, 3, 1), 10),
            sale(3, (2024, 1, 10), 1, sku_id=11),
            sale(4, (2022, 6, 1), 1000, sku_id=11),
        ],
    )


def test_product_reports(spark, two_years):
    def report(query, *columns):
        return rows(query(spark, two_years), *columns, "total_sales")

    p = product_reports
    assert report(p.sales_fy_by_line, "period_fy", "product_line") == {
        ("2022_fy", "Meadow", 1000), ("2023_fy", "Harbor", 110)}
    assert report(p.sales_ytd_by_line, "period_ytd", "product_line") == {
        ("2023_ytd", "Harbor", 100), ("2024_ytd", "Meadow", 1)}
    assert report(p.sales_fy_by_focus_sku, "period_fy", "sku_id") == {("2023_fy", 10, 100)}
    assert report(p.sales_ytd_by_focus_sku, "period_ytd", "sku_id") == {("2023_ytd", 10, 100)}
    assert report(p.sales_fy_by_audience, "period_fy", "adult_flag") == {("2022_fy", "y", 1000), ("2023_fy", "n", 110)}
    assert report(p.sales_ytd_by_audience, "period_ytd", "adult_flag") == {("2023_ytd", "n", 100), ("2024_ytd", "y", 1)}
    assert report(p.sales_fy_total, "period_fy") == {("2022_fy", 1000), ("2023_fy", 110)}
    assert report(p.sales_ytd_total, "period_ytd") == {("2023_ytd", 100), ("2024_ytd", 1)}


def test_city_reports(spark, two_years):
    def report(query, *columns):
        return rows(query(spark, two_years), *columns, "total_sales")

    c = city_reports
    by_type = {("2022_fy", "4_others", 1000), ("2023_fy", "1_core", 100), ("2023_fy", "4_others", 10)}
    assert report(c.sales_fy_by_city_type, "period_fy", "city_type") == by_type
    assert report(c.sales_ytd_by_city_type, "period_ytd", "city_type") == {
        ("2023_ytd", "1_core", 100), ("2024_ytd", "1_core", 1)}
    assert report(c.sales_fy_by_city, "period_fy", "delivery_city") == {("2023_fy", "Alpha", 100)}
    assert report(c.sales_ytd_by_city, "period_ytd", "delivery_city") == {
        ("2023_ytd", "Alpha", 100), ("2024_ytd", "Alpha", 1)}
    stored = c.city_sales_reports(spark, two_years).where("report = 'fy_by_city_type'")
    assert rows(stored, "period", "city_type", "total_sales") == by_type


def test_top_skus_take_the_smaller_sku_on_a_tie(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        products=[product(sku_id=10, product_line="Harbor")],
        order_lines=[
            sale(1, (2023, 3, 1), 60, sku_id=12),
            sale(2, (2023, 3, 2), 40, sku_id=12),
            sale(3, (2023, 3, 1), 100, sku_id=10),
            sale(4, (2023, 3, 1), 99, sku_id=9),
        ],
    )
    top = product_reports.top_skus_by_sales(spark, d, replace(STANDARD, top_skus=2))
    assert rows(top, "period_fy", "sales_rank", "sku_id", "product_line", "total_sales") == {
        ("2023_fy", 1, 10, "Harbor", 100), ("2023_fy", 2, 12, None, 100)}


def test_sales_by_month_and_channel(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        order_lines=[
            sale(1, (2023, 2, 10), 100),
            sale(1, (2023, 2, 10), 100),
            sale(2, (2023, 2, 11), 1),
            sale(3, (2023, 3, 1), 10),
            sale(4, (2023, 3, 1), 1000, channel="social"),
            sale(5, (2024, 1, 10), 5, channel="social"),
        ],
    )
    months = product_reports.sales_by_fiscal_month(spark, d)
    assert rows(months, "fiscal_year", "fiscal_month", "total_sales", "lines", "orders") == {
        (2023, 2, 201, 3, 2), (2023, 3, 10, 1, 1)}
    channels = product_reports.sales_fy_by_store_channel(spark, d)
    assert rows(channels, "period_fy", "channel", "total_sales", "orders") == {
        ("2023_fy", "marketplace", 211, 3), ("2023_fy", "social", 1000, 1)}


def test_member_sales_by_life_stage(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        member_bindings=[binding("a", datetime(2023, 1, 10, 9)), binding("c", datetime(2021, 6, 1, 9))],
        order_lines=[
            sale(1, (2023, 2, 10), 100, shopper_id="a"),
            sale(2, (2024, 1, 10), 7, shopper_id="a"),
            sale(3, (2022, 6, 1), 10, shopper_id="c"),
            sale(4, (2023, 6, 1), 20, shopper_id="c"),
            sale(5, (2023, 3, 1), 40, shopper_id="b"),
        ],
    )
    yearly = member_reports.member_sales_by_life_stage_fy(spark, d)
    assert rows(yearly, "period_fy", "life_stage_fy", "total_sales", "shoppers") == {
        ("2022_fy", "other", 10, 1), ("2023_fy", "new", 100, 1),
        ("2023_fy", "retained", 20, 1), ("2023_fy", "exception", 40, 1)}
    to_date = member_reports.member_sales_by_life_stage_ytd(spark, d)
    assert rows(to_date, "period_ytd", "life_stage_ytd", "total_sales", "shoppers") == {
        ("2023_ytd", "other", 100, 1), ("2024_ytd", "retained", 7, 1)}


def test_member_sales_by_product_attributes(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        products=[
            product(sku_id=10, retail_price=Decimal(500), marketplace_launch=date(2023, 12, 25)),
            product(sku_id=11, retail_price=Decimal(498), marketplace_launch=date(2023, 12, 24)),
        ],
        sku_lists=[("adult", "11", None, None)],
        order_lines=[
            sale(1, (2022, 6, 1), 9, sku_id=10),
            sale(2, (2023, 3, 1), 100, sku_id=10),
            sale(3, (2023, 3, 1), 30, sku_id=11),
            sale(4, (2023, 3, 1), 5, sku_id=12),
            sale(5, (2024, 1, 10), 1000, sku_id=10),
            sale(6, (2024, 1, 10), 200, sku_id=11),
            sale(7, (2024, 1, 10), 1, sku_id=12),
        ],
    )
    tiers = member_reports.member_sales_by_price_tier(spark, d)
    assert rows(tiers, "period_fy", "adult_flag", "price_tier", "total_sales") == {
        ("2022_fy", "n", "mpp", 9), ("2023_fy", "n", "mpp", 100),
        ("2023_fy", "y", "lpp", 30), ("2023_fy", "n", "exception", 5)}
    novelty = member_reports.novelty_sales_ytd(spark, d)
    assert rows(novelty, "novelty_ytd", "total_sales", "skus") == {("y", 1000, 1), ("n", 201, 2)}
    unknown = audits.unknown_sku_sales(spark, d)
    assert rows(unknown, "sku_id", "lines", "total_sales") == {(12, 2, 6)}


def test_member_sales_by_city_gender_and_household(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        cities=[("Alpha", "Tier 1", "1_core"), ("Beta", "Tier 5", "3_emerging")],
        order_headers=[(1, "Alpha", datetime(2023, 3, 1)), (1, "Beta", datetime(2023, 3, 2)),
                       (2, "Alpha", datetime(2023, 3, 1))],
        members=[member(member_id=1, gender_code=1, has_kid=1), member(member_id=2, gender_code=9)],
        member_relatives=[(2, 2, None), (3, 1, None)],
        order_lines=[
            sale(1, (2023, 3, 1), 100, member_id=1),
            sale(2, (2023, 3, 1), 10, member_id=2),
            sale(3, (2023, 3, 1), 1, member_id=3),
        ],
    )
    cities = member_reports.member_sales_by_city_tier(spark, d)
    assert rows(cities, "period_fy", "city_tier", "total_sales") == {
        ("2023_fy", "Tier 1", 110), ("2023_fy", "Tier 4+", 101)}
    genders = member_reports.member_sales_by_gender(spark, d)
    assert rows(genders, "period_fy", "gender", "total_sales", "members") == {
        ("2023_fy", "m", 100, 1), ("2023_fy", "exception", 11, 2)}
    households = member_reports.kid_household_sales(spark, d)
    assert rows(households, "period_fy", "has_kid", "total_sales", "members") == {
        ("2023_fy", "y", 110, 2), ("2023_fy", "n", 1, 1)}


def test_first_repeat_and_unranked_orders(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        order_lines=[
            sale(2, (2023, 2, 1), 100),
            sale(1, (2023, 3, 1), 10),
            sale(3, (2023, 1, 5), 1, is_gift="Y"),
        ],
    )
    kinds = audits.first_vs_repeat_order_sales(spark, d)
    assert rows(kinds, "period_fy", "order_kind", "total_sales", "orders") == {
        ("2023_fy", "first", 100, 1), ("2023_fy", "repeat", 10, 1), ("2023_fy", "unranked", 1, 1)}


def test_exception_labels_are_counted_apart(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        products=[product(sku_id=10)],
        members=[member(member_id=1)],
        member_bindings=[binding("a", datetime(2022, 1, 10, 9))],
        order_lines=[
            sale(1, (2023, 2, 10), 1000, shopper_id="a"),
            sale(2, (2024, 1, 10), 1, shopper_id="a"),
            sale(3, (2023, 3, 1), 10, shopper_id="a"),
            sale(4, (2023, 2, 10), 20, shopper_id="a", sku_id=12),
            sale(5, (2023, 2, 10), 40, shopper_id="b"),
            sale(6, (2023, 2, 10), 80, shopper_id="a", member_id=2),
        ],
    )
    assert rows(audits.exception_label_audit(spark, d), "label", "lines", "total_sales") == {
        ("period_fy", 1, 1), ("period_ytd", 1, 10), ("price_tier", 1, 20),
        ("life_stage_fy", 1, 40), ("life_stage_ytd", 1, 40), ("gender", 1, 80)}


def test_social_sales_by_line(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        products=[product(sku_id=10, product_line="Harbor"), product(sku_id=11, product_line="Meadow")],
        order_lines=[sale(1, (2024, 1, 10), 100, sku_id=11), sale(2, (2023, 1, 10), 7, sku_id=10)],
        social_sales=[
            social_row(order_id=1, member_id=1, list_amount=Decimal(1)),
            social_row(order_id=2, member_id=2, list_amount=Decimal(2)),
            social_row(order_id=3, member_id=2, list_amount=Decimal(4), sku_id=99),
            social_row(order_id=4, member_id=1, list_amount=Decimal(8), sale_date=date(2023, 12, 31)),
        ],
    )
    lines = social.social_sales_ytd_by_line(spark, d)
    assert rows(lines, "product_line", "total_sales", "members") == {("Harbor", 3, 2), (None, 4, 1)}
    channels = social.channel_sales_ytd_by_line(spark, d)
    assert rows(channels, "product_line", "marketplace_sales", "social_sales") == {
        ("Harbor", 0, 3), ("Meadow", 100, 0), (None, 0, 4)}


def test_social_life_stages_and_mart(spark, table_dir):
    joined, lately = date(2023, 6, 1), date(2024, 1, 3)
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        products=[product(sku_id=10, brand_store_launch=date(2024, 1, 2))],
        b2b_order_lines=[b2b(order_id=1, paid_at=datetime(2024, 1, 7)), b2b(order_id=2, paid_at=datetime(2024, 1, 5))],
        social_sales=[
            social_row(order_id=9, member_id=1, registered_on=joined, sale_date=date(2023, 7, 1)),
            social_row(order_id=1, member_id=1, registered_on=joined),
            social_row(order_id=2, member_id=1, registered_on=joined, store_id="family"),
            social_row(order_id=3, member_id=2, registered_on=lately),
            social_row(order_id=4, member_id=3, registered_on=lately, sale_date=date(2024, 2, 10)),
            social_row(order_id=5, member_id=4, registered_on=None),
            social_row(order_id=6, member_id=5, registered_on=joined),
        ],
    )
    stages = lifecycle.social_life_stage_by_month(spark, d)
    assert rows(stages, "member_id", "life_stage_fy", "life_stage_ytd") == {
        (1, "retained", "retained"), (2, "new", "new"), (3, "new", "other"),
        (4, "exception", "exception"), (5, "other", "other")}
    mart = marts.social_member_mart(spark, d).where("member_id = 1")
    assert rows(mart, "order_id", "order_rank", "period_ytd", "product_line", "price_tier", "novelty_ytd", "reg_year") == {
        (2, 1, "2024_ytd", "Harbor", "mpp", "n", 2023), (1, 2, "2024_ytd", "Harbor", "mpp", "y", 2023)}

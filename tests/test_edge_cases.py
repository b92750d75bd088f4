"""Boundary cases on small literal tables (all rows are made up for the tests)."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

from tillroll.plans import audits, city_reports, facts, lifecycle, marts, member_reports, members, product_reports, social
from tillroll.settings import STANDARD
from tests.rows import b2b, binding, fiscal_calendar, line, member, product, social as social_row


def _ids(df, col="order_id"):
    return sorted(r[col] for r in df.collect())


def test_sales_filters_keep_their_own_populations(spark, table_dir):
    d = table_dir(
        order_lines=[
            line(order_id=1, paid_price=Decimal("58.99")),
            line(order_id=2, paid_price=Decimal("59.00")),
            line(order_id=3, paid_price=None),
            line(order_id=4, list_price=Decimal("0")),
            line(order_id=5, paid_at=datetime(2024, 2, 20, 23, 59, 59)),
            line(order_id=6, paid_at=datetime(2024, 2, 21, 0, 0, 0)),
            line(order_id=7, shopper_id=None),
            line(order_id=8, is_delivered="y"),
            line(order_id=9, is_gift_by_value="Y"),
            line(order_id=10, channel="social"),
            line(order_id=11, is_member=0),
            line(order_id=12, is_gift="Y"),
        ],
        fiscal_calendar=fiscal_calendar(),
    )
    assert _ids(facts.qualified_member_lines(spark, d)) == [2, 5, 12]
    assert _ids(facts.member_history_lines(spark, d)) == [2, 5, 9]
    assert _ids(facts.product_sales_fact(spark, d)) == [2, 5, 11, 12]
    assert len(facts.city_sales_fact(spark, d).collect()) == 5


def test_period_labels_at_boundaries(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(skip={date(2023, 2, 15)}),
        order_lines=[line(order_id=1, paid_at=datetime(2023, 2, 15, 9))],
    )
    labels = {r.cal_date: r for r in facts.period_labels_by_day(spark, d).collect()}
    assert labels[date(2023, 1, 1)].period_fy == "2022_fy"
    assert labels[date(2023, 1, 2)].period_fy == "2023_fy"
    assert labels[date(2024, 1, 1)].period_fy == "exception"
    assert labels[date(2023, 2, 21)].period_ytd == "2023_ytd"
    assert labels[date(2023, 2, 22)].period_ytd == "exception"
    assert labels[date(2024, 2, 20)].period_ytd == "2024_ytd"
    assert labels[date(2024, 2, 20)].social_period_ytd == "2024_ytd"
    assert labels[date(2023, 2, 20)].social_period_ytd == "exception"
    assert labels[date(2024, 2, 21)].period_ytd == "exception"
    assert date(2023, 2, 15) not in labels
    (row,) = facts.product_sales_fact(spark, d).collect()
    assert row.sale_year is None and row.period_fy == "exception" and row.period_ytd is None
    gaps = audits.calendar_gaps(spark, d).collect()
    assert [(g.cal_date, g.issue, g.copies) for g in gaps] == [(date(2023, 2, 15), "missing", 0)]


def test_list_matches_repeat_lines(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        sku_lists=[
            ("adult", "10", None, None), ("adult", "10", None, None),
            ("adult", " 11", None, None), ("adult", "011", None, None),
            ("focus", "12", date(2023, 3, 1), date(2023, 3, 10)),
            ("focus", "12", date(2023, 3, 5), date(2023, 3, 20)),
            ("focus", "13", date(2023, 3, 1), None),
        ],
        order_lines=[
            line(order_id=1, sku_id=10),
            line(order_id=2, sku_id=11),
            line(order_id=3, sku_id=12, paid_at=datetime(2023, 3, 1, 0, 0)),
            line(order_id=4, sku_id=12, paid_at=datetime(2023, 3, 10, 23, 0)),
            line(order_id=5, sku_id=12, paid_at=datetime(2023, 3, 21, 9, 0)),
            line(order_id=6, sku_id=13, paid_at=datetime(2023, 3, 5, 9, 0)),
        ],
    )
    rows = facts.product_sales_fact(spark, d).collect()
    by_order = {}
    for r in rows:
        by_order.setdefault(r.order_id, []).append((r.adult_flag, r.focus_flag))
    assert by_order[1] == [("y", "n"), ("y", "n")]
    assert by_order[2] == [("n", "n")]
    assert by_order[3] == [("n", "y")]
    assert by_order[4] == [("n", "y"), ("n", "y")]
    assert by_order[5] == [("n", "n")]
    assert by_order[6] == [("n", "n")]
    audit = {(r.source, r.key): r.copies for r in audits.row_multiplication_audit(spark, d).collect()}
    assert audit == {("adult_list", "10"): 2, ("focus_overlap", "12"): 2}


def test_price_tier_boundaries(spark, table_dir):
    prices = ["498.99", "499", "1599.99", "1600", "398.99", "399", "999.99", "1000", None]
    d = table_dir(
        products=[product(sku_id=i, retail_price=Decimal(p) if p else None) for i, p in enumerate(prices)],
        sku_lists=[("adult", str(i), None, None) for i in range(4)],
    )
    tiers = {r.sku_id: r.price_tier for r in product_reports.sku_price_tiers(spark, d).collect()}
    assert [tiers[i] for i in range(len(prices))] == [
        "lpp", "mpp", "mpp", "hpp", "lpp", "mpp", "mpp", "hpp", "exception",
    ]


def test_registration_and_life_stages(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        member_bindings=[
            binding("a", datetime(2023, 1, 10, 9)),
            binding("a", datetime(2020, 1, 1, 9), id_type="open_id"),
            binding("a", datetime(2019, 1, 1, 9), channel="social"),
            binding("b", datetime(2023, 5, 10, 9)),
            binding("c", datetime(2021, 6, 1, 9)),
            binding("d", datetime(2024, 2, 21, 9)),
        ],
        order_lines=[
            line(order_id=1, shopper_id="a", paid_at=datetime(2023, 2, 10, 9)),
            line(order_id=2, shopper_id="b", paid_at=datetime(2023, 2, 10, 9)),
            line(order_id=3, shopper_id="c", paid_at=datetime(2022, 6, 1, 9)),
            line(order_id=4, shopper_id="c", paid_at=datetime(2023, 6, 1, 9)),
            line(order_id=5, shopper_id="d", paid_at=datetime(2023, 6, 1, 9)),
        ],
    )
    reg = {r.shopper_id: r for r in lifecycle.shopper_first_registration(spark, d).collect()}
    assert reg["a"].registered_at == datetime(2023, 1, 10, 9) and (reg["a"].reg_year, reg["a"].reg_month) == (2023, 1)
    assert "d" not in reg
    stages = {
        (r.shopper_id, r.sale_year): (r.life_stage_fy, r.life_stage_ytd)
        for r in lifecycle.marketplace_life_stage_by_month(spark, d).collect()
    }
    assert stages[("a", 2023)] == ("new", "other")
    assert stages[("b", 2023)] == ("new", "exception")
    assert stages[("c", 2023)] == ("retained", "retained")
    assert stages[("c", 2022)] == ("other", "other")
    assert stages[("d", 2023)] == ("exception", "exception")


def test_retained_needs_the_year_just_before(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        order_lines=[
            line(order_id=1, paid_at=datetime(2021, 6, 1, 9)),
            line(order_id=2, paid_at=datetime(2023, 6, 1, 9)),
            line(order_id=3, shopper_id="s2", paid_at=datetime(2022, 6, 1, 9)),
            line(order_id=4, shopper_id="s2", paid_at=datetime(2023, 6, 1, 9)),
        ],
    )
    assert [tuple(r) for r in lifecycle.retained_shopper_years(spark, d).collect()] == [("s2", 2023)]


def test_order_ranks_ties_and_gift_only_orders(spark, table_dir):
    t = datetime(2023, 3, 1, 10)
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        order_lines=[
            line(order_id=5, paid_at=t),
            line(order_id=3, paid_at=t),
            line(order_id=3, paid_at=datetime(2023, 3, 2, 10)),
            line(order_id=7, paid_at=datetime(2023, 2, 1, 10)),
            line(order_id=9, paid_at=datetime(2023, 1, 15, 10), is_gift="Y"),
        ],
    )
    seq = {r.order_id: r.order_rank for r in lifecycle.marketplace_order_sequence(spark, d).collect()}
    assert seq == {7: 1, 3: 2, 5: 3}
    unranked = audits.unranked_member_orders(spark, d).collect()
    assert [(r.order_id, r.lines) for r in unranked] == [(9, 1)]
    mart = {r.order_id: r.order_rank for r in marts.marketplace_member_mart(spark, d).collect()}
    assert mart[9] is None and mart[3] == 2


def test_social_unpaid_orders_rank_last(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        b2b_order_lines=[b2b(order_id=1, paid_at=datetime(2024, 1, 5, 10))],
        order_lines=[line(order_id=2, channel="social", paid_at=datetime(2024, 1, 3, 10)),
                     line(order_id=1, channel="social", paid_at=datetime(2024, 2, 25, 10))],
        social_sales=[social_row(order_id=1), social_row(order_id=2), social_row(order_id=3),
                      social_row(order_id=3)],
    )
    pay = {r.order_id: r.first_paid_at for r in lifecycle.social_first_payment(spark, d).collect()}
    assert pay == {1: datetime(2024, 1, 5, 10), 2: datetime(2024, 1, 3, 10)}
    seq = {r.order_id: r.order_rank for r in lifecycle.social_order_sequence(spark, d).collect()}
    assert seq == {2: 1, 1: 2, 3: 3}
    gaps = audits.social_payment_gaps(spark, d).collect()
    assert [(r.order_id, r.lines, r.total_sales) for r in gaps] == [(3, 2, Decimal("100.00"))]


def test_member_profile_labels(spark, table_dir):
    then = replace(STANDARD, member_run_date=date(2024, 2, 21))
    d = table_dir(
        members=[
            member(member_id=1, gender_code=1, birthday=date(2000, 2, 1), has_kid=1),
            member(member_id=2, gender_code=3, birthday=None),
            member(member_id=3, gender_code=None, birthday=date(2030, 1, 1)),
            member(member_id=4, gender_code=0, has_kid=1, joined_at=datetime(2024, 3, 1)),
            member(member_id=5, gender_code=2, has_kid=None),
        ],
        member_relatives=[(1, 2, None), (1, 2, None), (99, 2, None), (5, 1, None)],
    )
    prof = {r.member_id: (r.gender, r.age, r.has_kid) for r in members.member_profile(spark, d, then).collect()}
    assert prof == {
        1: ("m", 24, "y"), 2: ("exception", None, "n"), 3: ("exception", -5, "n"),
        4: ("u", 34, "n"), 5: ("f", 34, "n"),
    }
    assert _ids(members.members_with_kids(spark, d, then), "member_id") == [1, 99]


def test_watchlist_flags_every_line_of_a_listed_shopper(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        watchlist_orders=[("1,000,097", "made-up reason"), ("1,000,098 ", None), ("1，000，099", None),
                          ("1,000,097", None)],
        order_lines=[
            line(order_id=97, platform_order_id="1000097", shopper_id="x", channel="social", is_delivered="N"),
            line(order_id=98, platform_order_id="1000098", shopper_id="y"),
            line(order_id=99, platform_order_id="1000099", shopper_id="z"),
            line(order_id=100, platform_order_id="1000100", shopper_id="x"),
        ],
    )
    assert [tuple(r) for r in members.watchlisted_shoppers(spark, d).collect()] == [("x", 1)]
    share = {r.watchlist_flag: (r.shoppers, r.lines) for r in member_reports.watchlist_sales_share(spark, d).collect()}
    assert share == {"y": (1, 1), "n": (2, 2)}
    matches = {r.raw_order_id: (r.listed_id, r.matched, r.shoppers, r.copies)
               for r in members.watchlist_order_matches(spark, d).collect()}
    assert matches["1,000,097"] == ("1000097", True, 1, 2)
    assert matches["1,000,098 "] == ("1000098 ", False, 0, 1)
    assert matches["1，000，099"][1] is False


def test_novelty_by_launch_and_store(spark, table_dir):
    launches = [date(2023, 12, 24), date(2023, 12, 25), date(2024, 2, 21), None]
    d = table_dir(
        products=[product(sku_id=i, marketplace_launch=l, brand_store_launch=date(2024, 1, 2),
                          family_store_launch=date(2023, 1, 2)) for i, l in enumerate(launches)],
        social_sales=[social_row(store_id="brand", sku_id=0, member_id=1),
                      social_row(store_id="brand ", sku_id=0, member_id=2),
                      social_row(store_id="outlet", sku_id=0, member_id=3),
                      social_row(store_id="family", sku_id=0, member_id=4),
                      social_row(store_id=None, sku_id=0, member_id=5)],
    )
    flags = {r.sku_id: r.novelty_marketplace for r in product_reports.sku_novelty(spark, d).collect()}
    assert flags == {0: "n", 1: "y", 2: "n", 3: "n"}
    stores = {(r.store_id, r.novelty_ytd): r.members for r in social.social_sales_ytd_by_store(spark, d).collect()}
    assert stores == {("brand", "y"): 1, ("brand ", "n"): 1, ("outlet", "n"): 1, ("family", "n"): 1, (None, "n"): 1}


def test_orders_with_two_cities_repeat_their_lines(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        cities=[("Alpha", "Tier 1", "1_core"), ("Beta", "tier 2", None), ("Beta", "Tier 2", "2_growth")],
        order_headers=[(1, "Alpha", datetime(2023, 3, 1)), (1, "Alpha", datetime(2023, 3, 2)),
                       (2, "Alpha", datetime(2023, 3, 1)), (2, "Beta", datetime(2023, 3, 5)),
                       (3, "Gamma ", datetime(2023, 3, 1)), (4, "Alpha", datetime(2024, 2, 21))],
        order_lines=[line(order_id=i) for i in (1, 2, 3, 4)],
    )
    cities = sorted((r.order_id, r.delivery_city) for r in city_reports.order_delivery_cities(spark, d).collect())
    assert cities == [(1, "Alpha"), (2, "Alpha"), (2, "Beta"), (3, "Gamma ")]
    fact = sorted((r.delivery_city or "", r.city_type) for r in facts.city_sales_fact(spark, d).collect())
    assert fact == [("", "4_others"), ("Alpha", "1_core"), ("Alpha", "1_core"), ("Beta", "2_growth"),
                    ("Beta", "4_others"), ("Gamma ", "4_others")]
    segments = {(r.delivery_city, r.city_tier, r.city_type) for r in city_reports.city_segments(spark, d).collect()}
    assert ("Beta", "Tier 4+", "4_others") in segments and ("Beta", "Tier 2", "2_growth") in segments
    assert ("Gamma ", "Tier 4+", "4_others") in segments


def test_mart_novelty_compares_fiscal_years_only(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        products=[product(sku_id=10, marketplace_launch=date(2023, 11, 1)),
                  product(sku_id=11, marketplace_launch=date(2024, 1, 5)),
                  product(sku_id=12, marketplace_launch=None)],
        order_lines=[line(order_id=1, sku_id=10, paid_at=datetime(2023, 3, 1, 9)),
                     line(order_id=2, sku_id=11, paid_at=datetime(2024, 1, 3, 9)),
                     line(order_id=3, sku_id=12, paid_at=datetime(2024, 1, 3, 9))],
    )
    rows = {r.order_id: (r.novelty_fy, r.novelty_ytd) for r in marts.marketplace_member_mart(spark, d).collect()}
    assert rows == {1: ("y", "n"), 2: ("y", "y"), 3: ("n", "n")}


def test_late_joiners_count_as_parents_today_only(spark, table_dir):
    joined = [(1, 1, None, 1, datetime(2024, 5, 1)), (2, 1, None, 1, datetime(2023, 5, 1)),
              (3, 1, None, 0, datetime(2023, 5, 1)), (4, 1, None, 1, datetime(2999, 1, 1))]
    d = table_dir(members=joined, member_relatives=[(9, 2, None), (3, 1, None)])
    today = {r.member_id for r in members.members_with_kids(spark, d).collect()}
    assert today == {1, 2, 9}
    then = replace(STANDARD, member_run_date=date(2024, 2, 21))
    assert {r.member_id for r in members.members_with_kids(spark, d, then).collect()} == {2, 9}
    assert {r.member_id: r.has_kid for r in members.member_profile(spark, d).collect()} == {
        1: "y", 2: "y", 3: "n", 4: "n"
    }


def test_members_of_both_channels(spark, table_dir):
    d = table_dir(
        order_lines=[line(order_id=1, member_id=1), line(order_id=1, member_id=1), line(order_id=2, member_id=2)],
        social_sales=[social_row(order_id=5, member_id=1), social_row(order_id=6, member_id=3)],
    )
    rows = {r.member_id: (r.channels, r.marketplace_orders, r.social_orders)
            for r in members.cross_channel_members(spark, d).collect()}
    assert rows == {1: ("both", 1, 1), 2: ("marketplace", 1, 0), 3: ("social", 0, 1)}


def test_stored_marts_hold_one_copy_after_two_runs(spark, table_dir):
    d = table_dir(
        fiscal_calendar=fiscal_calendar(),
        order_lines=[line(order_id=1, paid_at=datetime(2023, 3, 1, 9)), line(order_id=2, paid_at=datetime(2023, 3, 2, 9))],
        social_sales=[social_row(member_id=1)],
    )
    for _ in range(2):
        counts = {(r.mart, r.mart_rows, r.orders) for r in marts.stored_member_marts(spark, d).collect()}
        assert counts == {("marketplace", 2, 2), ("social", 1, 1)}
    assert len(spark.table("marketplace_member_mart").columns) == 35
    assert len(spark.table("social_member_mart").columns) == 22

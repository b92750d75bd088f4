"""Every query with DuckDB SQL returns the same rows as DuckDB running it.

Pairs are found by name: a constant ``NAME`` in ``tillroll.plans.<area>_sql``
is the DuckDB statement of the function ``name`` in ``tillroll.plans.<area>``.
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.oracle_support import assert_same_rows

AREAS = [
    "facts", "product_reports", "city_reports", "lifecycle", "member_reports",
    "members", "social", "audits", "marts", "baskets", "prices", "sales_days",
]


def oracle_pairs():
    pairs = []
    for area in AREAS:
        code = importlib.import_module(f"tillroll.plans.{area}")
        sql = importlib.import_module(f"tillroll.plans.{area}_sql")
        for const in dir(sql):
            if const.isupper() and isinstance(getattr(sql, const), str):
                fn = getattr(code, const.lower(), None)
                if callable(fn) and getattr(fn, "__module__", "") == code.__name__:
                    pairs.append(pytest.param(fn, getattr(sql, const), id=f"{area}.{const.lower()}"))
    return pairs


PAIRS = oracle_pairs()


def test_every_area_has_duckdb_statements():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_duckdb_sql(spark, query, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    assert_same_rows(query(spark, data_dir), sql, data_dir)

"""Grouped sales totals by period and dimensions."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_by(df: DataFrame, cols: list[str]) -> DataFrame:
    """Ascending sort with NULLs last on every key."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def sales_by(
    fact: DataFrame,
    period_col: str,
    periods,
    dims: list[str],
    where: Column | None = None,
    amount: str = "list_amount",
) -> DataFrame:
    """Sum ``amount`` by period and dimensions, for the given periods only.

    Returns ``(period_col, *dims, total_sales)`` sorted by the keys, NULLs last.
    The sum is computed partially on each map task before the shuffle.
    """
    rows = fact.where(F.col(period_col).isin(*periods))
    if where is not None:
        rows = rows.where(where)
    totals = rows.groupBy(period_col, *dims).agg(F.sum(amount).alias("total_sales"))
    return sorted_by(totals, [period_col, *dims])


@dataclass(frozen=True)
class ReportSpec:
    """One report of a batch: a period column, allowed periods and group columns."""

    name: str
    period_col: str
    periods: tuple[str, ...]
    dims: tuple[str, ...] = ()
    where: Column | None = field(default=None, compare=False)


def many_reports(
    fact: DataFrame,
    specs: list[ReportSpec],
    dim_names: list[str],
    amount: str = "list_amount",
    dim_types: dict[str, str] | None = None,
) -> DataFrame:
    """Compute several grouped reports in one pass over ``fact``.

    Each fact row is expanded into one tagged row per report it belongs to
    (``report, period, <dim_names>``), and a single aggregation sums them all.
    The fact is read and joined once, whatever the number of reports, and the
    shuffle carries only partial sums.  ``dim_names`` are the output slots for
    group values; a report fills its dims into the first slots and leaves the
    rest NULL.
    """
    dim_types = dim_types or {}
    entries = []
    for spec in specs:
        keep = F.col(spec.period_col).isin(*spec.periods)
        if spec.where is not None:
            keep = keep & spec.where
        values = []
        for i, slot in enumerate(dim_names):
            if i < len(spec.dims):
                v = F.col(spec.dims[i])
            else:
                v = F.lit(None)
            values.append(v.cast(dim_types.get(slot, "string")).alias(slot))
        entries.append(
            F.when(
                keep,
                F.struct(
                    F.lit(spec.name).alias("report"),
                    F.col(spec.period_col).alias("period"),
                    *values,
                ),
            )
        )
    tagged = fact.select(
        F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_r"),
        F.col(amount).alias("_amount"),
    )
    return (
        tagged.select("_r.*", "_amount")
        .groupBy("report", "period", *dim_names)
        .agg(F.sum("_amount").alias("total_sales"))
    )

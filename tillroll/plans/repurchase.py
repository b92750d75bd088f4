"""How likely each member shopper is to buy again soon."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sales import member_history
from tillroll.settings import STANDARD, ReportSettings
from tillroll.sources.tables import SalesTables

# Days for which the scores hold, from the cutoff on.
HORIZON = 40
# Earlier spans of that length from which the model learns who came back.
SPANS = 9
# What the coefficients are without data (about one shopper in ten returns), and the
# weight of that belief in shoppers.
BELIEF, WEIGHT = np.array([-2.2, 0.0, 0.0, 0.0]), 1.0


def _traits(orders: Column, weeks: Column) -> list[Column]:
    """Model inputs: a constant, how often the shopper bought, and how long ago last."""
    return [F.lit(1.0), F.log(orders), F.log(weeks + 1), weeks / 52]


def fit_returns(groups: list[tuple[list[float], int, int]]) -> np.ndarray:
    """Logistic coefficients from (traits, shoppers, returned), by Newton's method."""
    traits = np.array([g[0] for g in groups], dtype=float).reshape(-1, len(BELIEF))
    shoppers, returned = (np.array([g[i] for g in groups], dtype=float) for i in (1, 2))
    found = BELIEF.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(traits @ found, -30, 30)))
        slope = traits.T @ (returned - shoppers * chance) - WEIGHT * (found - BELIEF)
        bend = (traits * (shoppers * chance * (1 - chance))[:, None]).T @ traits + WEIGHT * np.eye(len(BELIEF))
        step = np.linalg.solve(bend, slope)
        found = found + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return found


def repurchase_scores(spark, data_dir, settings: ReportSettings = STANDARD) -> DataFrame:
    """Each member shopper's orders so far and chance of buying again within 40 days.

    The model looks back from several earlier days, counts who then bought again by
    number of orders and weeks since the last one, and applies what it learns to the
    cutoff.  Only purchases before the cutoff are read.
    """
    orders = (
        member_history(SalesTables(spark, data_dir).order_lines, settings)
        .groupBy("shopper_id", "order_id")
        .agg(F.to_date(F.min("paid_at")).alias("day"))
    )
    days = [settings.cutoff - timedelta(days=HORIZON * k) for k in range(SPANS + 1)]
    known = [
        column
        for k, day in enumerate(days)
        for column in (
            F.count_if(F.col("day") < F.lit(day)).alias(f"orders{k}"),
            F.max(F.when(F.col("day") < F.lit(day), F.col("day"))).alias(f"last{k}"),
            F.max((F.col("day") >= F.lit(day)) & (F.col("day") < F.lit(day + timedelta(days=HORIZON)))).alias(f"again{k}"),
        )
    ]
    shoppers = orders.groupBy("shopper_id").agg(*known)

    def weeks(k: int) -> Column:
        return F.floor(F.datediff(F.lit(days[k]), F.col(f"last{k}")) / 7)

    looks = F.array(*[
        F.struct(F.col(f"orders{k}").alias("orders"), weeks(k).alias("weeks"), F.col(f"again{k}").alias("again"))
        for k in range(1, SPANS + 1)
    ])
    # Beyond 64 orders only the power of two counts, so the groups stay few for any data.
    size = F.when(F.col("orders") <= 64, F.col("orders")).otherwise(F.pow(F.lit(2), F.floor(F.log2("orders"))))
    groups = (
        shoppers.select(F.inline(looks))
        .where("orders > 0")
        .groupBy(size.cast("double").alias("orders"), "weeks")
        .agg(F.count("*").alias("shoppers"), F.count_if("again").alias("returned"))
        .select(F.array(*_traits(F.col("orders"), F.col("weeks"))).alias("traits"), "shoppers", "returned")
    )
    found = fit_returns([tuple(r) for r in groups.collect()])
    total = sum((F.lit(float(c)) * t for c, t in zip(found, _traits(F.col("orders0"), weeks(0)))), F.lit(0.0))
    return shoppers.select("shopper_id", F.col("orders0").alias("orders"), (1 / (1 + F.exp(-total))).alias("score"))

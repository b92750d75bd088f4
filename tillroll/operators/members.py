"""Member profile: gender, age, children and the reseller watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import age_in_years, gender_label, yes_no
from tillroll.settings import ReportSettings


def members_with_kids(
    relatives: DataFrame, members: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Member ids known to have a child, each once.

    A relative of type 2 (child), or a has-kid mark on a member who joined
    before the run date.  Relative rows need not match a member.
    """
    from_relatives = relatives.where(F.col("person_type") == F.lit(2)).select("member_id")
    joined_before = (
        F.col("joined_at") < F.current_date().cast("timestamp_ntz")
        if settings.member_run_date is None
        else F.col("joined_at") < F.lit(settings.member_run_date).cast("timestamp_ntz")
    )
    from_members = members.where((F.col("has_kid") == F.lit(1)) & joined_before).select(
        "member_id"
    )
    return from_relatives.unionByName(from_members).distinct()


def member_profile(
    members: DataFrame, relatives: DataFrame, settings: ReportSettings
) -> DataFrame:
    """One row per member: gender label, birthday, age in 365-day years, has_kid."""
    kids = members_with_kids(relatives, members, settings).select(
        F.col("member_id").alias("_kid_member")
    )
    return (
        members.join(kids, members["member_id"] == kids["_kid_member"], "left")
        .select(
            "member_id",
            gender_label("gender_code").alias("gender"),
            "birthday",
            age_in_years("birthday", settings.age_anchor).alias("age"),
            yes_no(F.col("_kid_member").isNotNull()).alias("has_kid"),
        )
    )


def listed_order_ids(watchlist: DataFrame) -> DataFrame:
    """Watchlist ids with every ASCII comma removed; nothing else is changed."""
    return watchlist.select(
        F.replace(F.col("raw_order_id"), F.lit(","), F.lit("")).alias("listed_id")
    ).distinct()


def watchlisted_shoppers(lines: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Shoppers with any listed order, on any channel, date or delivery state.

    Output: ``shopper_id, listed_orders`` (distinct listed order numbers).
    The listed ids are deduplicated first, so the semi-join never repeats
    lines; the shopper aggregation is partial on the map side.
    """
    ids = listed_order_ids(watchlist)
    listed = lines.select("shopper_id", "platform_order_id").join(
        ids, lines["platform_order_id"] == ids["listed_id"], "left_semi"
    )
    return (
        listed.where(F.col("shopper_id").isNotNull())
        .groupBy("shopper_id")
        .agg(F.countDistinct("platform_order_id").alias("listed_orders"))
    )


def watchlist_order_matches(lines: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each distinct listed raw id: its cleaned id, whether it matches an order,
    how many distinct shoppers placed it, and how often it is listed."""
    listed = watchlist.groupBy("raw_order_id").agg(F.count(F.lit(1)).alias("copies"))
    listed = listed.withColumn(
        "listed_id", F.replace(F.col("raw_order_id"), F.lit(","), F.lit(""))
    )
    ids = listed.select("listed_id").distinct()
    hits = (
        lines.select("platform_order_id", "shopper_id")
        .join(ids, lines["platform_order_id"] == ids["listed_id"], "left_semi")
        .groupBy(F.col("platform_order_id").alias("_hit_id"))
        .agg(F.countDistinct("shopper_id").alias("_shoppers"))
    )
    return listed.join(hits, listed["listed_id"] == hits["_hit_id"], "left").select(
        "raw_order_id",
        "listed_id",
        F.col("_hit_id").isNotNull().alias("matched"),
        F.coalesce(F.col("_shoppers"), F.lit(0)).cast("long").alias("shoppers"),
        F.col("copies").cast("long").alias("copies"),
    )

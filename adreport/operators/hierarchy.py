"""Joins across the current entity hierarchy: account > campaign > ad set > ad > report row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreport.functions import totals
from adreport.functions.metrics import from_micros
from adreport.operators.keys import join_on


def look_up(
    rows: DataFrame, key: str, entities: DataFrame, *fields: str, how: str = "left"
) -> DataFrame:
    """Join ``entities`` on the foreign key ``key`` and add ``fields``, given as SQL expressions.

    Entity tables grow with the data, so there is no broadcast hint. Spark broadcasts a table if its
    measured size allows, and otherwise shuffles and splits skewed partitions.
    """
    return join_on(rows, entities.selectExpr(f"id AS {key}", *fields), [key], how)


def ads_with_ad_sets(ads: DataFrame, ad_sets: DataFrame) -> DataFrame:
    """Enrich ads with flight times and their ad set's ``campaign_id`` and ``asset_format``.

    ``flight_start`` and ``flight_end`` use the ad's own times, falling back to the ad set's. Joining
    these small tables first means that report rows need only one join.
    """
    fields = (
        "campaign_id",
        "asset_format",
        "start_time AS flight_start",
        "end_time AS flight_end",
    )
    return look_up(ads, "ad_set_id", ad_sets, *fields).withColumns(
        {
            "flight_start": F.coalesce("start_time", "flight_start"),
            "flight_end": F.coalesce("end_time", "flight_end"),
        }
    )


def ad_set_daily_spend(daily_metrics: DataFrame, ads: DataFrame) -> DataFrame:
    """Sum ``spend`` per ``ad_set_id`` and ``day`` over the report rows of known ads."""
    joined_df = look_up(
        daily_metrics,
        "entity_id",
        ads.filter("ad_set_id IS NOT NULL"),
        "ad_set_id",
        how="inner",
    )
    return joined_df.groupBy("ad_set_id", "day").agg(*totals.subtotals("spend"))


def with_lifetime_budget(ad_sets: DataFrame) -> DataFrame:
    """Filter to ad sets with a positive lifetime budget and convert ``budget`` to currency units."""
    budgeted_ad_sets = ad_sets.filter(
        "budget.type = 'LIFETIME' AND budget.micro_amount > 0"
    )
    return budgeted_ad_sets.withColumn("budget", from_micros("budget.micro_amount"))

"""Ad set targeting analysis: audiences, per-target performance and targeting overlap."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.functions import totals
from adreport.functions.metrics import ratio
from adreport.operators.hierarchy import look_up
from adreport.operators.intervals import count_overlaps
from adreport.operators.similarity import find_similar_pairs
from adreport.sinks.warehouse import save_table
from adreport.sources.tables import Tables
from adreport.streams import AD_REPORT, AD_SETS, ADS

# Array fields in an ad set's targets struct. The ID arrays define its audience.
ID_LISTS = (
    "genre_ids",
    "interest_ids",
    "artist_ids",
    "podcast_episode_topic_ids",
    "playlist_ids",
)
TARGET_LISTS = ("genders", "platforms", "placements", *ID_LISTS)


def _explode_lists_sql(list_names: Sequence[str]) -> str:
    """Build a SQL expression that unpivots targeting lists into (``list_name``, ``items``) rows."""
    stack_args = ", ".join(f"'{name}', targets.{name}" for name in list_names)
    return f"stack({len(list_names)}, {stack_args}) AS (list_name, items)"


def targeting_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a bridge table linking ad sets to each distinct value in their targeting lists."""
    bridge = (
        Tables(spark, data_dir)
        .current(AD_SETS)
        .selectExpr("id AS ad_set_id", _explode_lists_sql(TARGET_LISTS))
        .select(
            "ad_set_id",
            "list_name",
            F.posexplode("items").alias("position", "target_value"),
        )
        .filter("target_value IS NOT NULL")
        .groupBy("ad_set_id", "list_name", "target_value")
        .agg(
            F.min("position").alias("first_position"),
            F.count("*").cast("int").alias("mentions"),
        )
    )
    return save_table(bridge, output_dir, "ad_set_targets")


def targeting_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's click-through rate and its lift over the rate across all ads.

    An ad set's metrics are fully attributed to each of its targets, so the rows are not additive.
    """
    tables = Tables(spark, data_dir)
    metric_cols = ("impressions", "clicks")
    sum_exprs = totals.merge_subtotals(*metric_cols)
    ad_days = tables.metrics(AD_REPORT, *map(str.upper, metric_cols))
    ad_totals = ad_days.groupBy("entity_id").agg(*totals.subtotals(*metric_cols))
    joined = look_up(ad_totals, "entity_id", tables.current(ADS), "ad_set_id")
    ad_set_totals = materialize(
        joined.groupBy(F.col("ad_set_id").alias("id")).agg(*sum_exprs)
    )
    overall_totals = ad_set_totals.agg(*sum_exprs).select(
        *totals.totals_as_doubles(*metric_cols)
    )
    overall_rate = overall_totals.select(ratio("clicks", "impressions")).scalar()
    return (
        tables.current(AD_SETS)
        .join(ad_set_totals, "id", "left")
        .selectExpr("impressions", "clicks", _explode_lists_sql(ID_LISTS))
        .withColumn("target_id", F.explode(F.array_distinct("items")))
        .filter("target_id IS NOT NULL")
        .groupBy("list_name", "target_id")
        .agg(F.count("*").alias("ad_set_count"), *sum_exprs)
        .select(
            "list_name",
            "target_id",
            "ad_set_count",
            *totals.totals_as_doubles(*metric_cols),
        )
        .fillna(0, metric_cols)
        .withColumn("click_rate", ratio("clicks", "impressions"))
        .withColumn("lift", ratio("click_rate", overall_rate))
    )


def competing_ad_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ad set and interest, count the account's other ad sets targeting it concurrently."""
    flights = (
        Tables(spark, data_dir)
        .current(AD_SETS)
        .filter("coalesce(start_time < end_time, true)")
        .withColumnRenamed("id", "ad_set_id")
        .withColumn("interest_id", F.explode(F.array_distinct("targets.interest_ids")))
        .filter("interest_id IS NOT NULL")
    )
    return (
        count_overlaps(flights, ["account_id", "interest_id"], "ad_set_id")
        .filter("overlaps > 0")
        .selectExpr("ad_set_id", "interest_id", "account_id", "overlaps AS rival_count")
    )


def similar_audience_search(
    spark: SparkSession, data_dir: str, threshold: str = "4/5", min_targets: int = 5
) -> DataFrame:
    """Find pairs of ad sets with near-duplicate audiences, across all accounts.

    Pairs are scored by the Jaccard similarity of their targets, and every result is verified exactly.
    Identical audiences are always found; other matches are found with at least 99.9% probability.
    """
    target_exprs = (
        f"coalesce(transform(targets.{name}, id -> '{index}:' || id), array())"
        for index, name in enumerate(ID_LISTS)
    )
    members_expr = (
        f"sort_array(array_distinct(array_compact(concat({', '.join(target_exprs)}))))"
    )
    ad_sets = Tables(spark, data_dir).current(AD_SETS)
    audiences = materialize(ad_sets.selectExpr("id", f"{members_expr} AS members"))
    pairs = find_similar_pairs(
        audiences.filter(F.size("members") >= min_targets), Fraction(str(threshold))
    )
    return pairs.withColumnRenamed("shared", "shared_targets")

"""Jobs that analyze creative assets across all the ads that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.functions import totals
from adreport.functions.metrics import ratio
from adreport.operators.graphs import connected_components
from adreport.operators.hierarchy import look_up
from adreport.operators.keys import join_on
from adreport.sources.tables import Tables
from adreport.streams import AD_REPORT, ADS


def creative_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's weekly click-through rate and compare it with its first week of delivery."""
    tables = Tables(spark, data_dir)
    delivery_metrics = tables.metrics(AD_REPORT, "IMPRESSIONS", "CLICKS").filter(
        "impressions > 0"
    )
    daily_metrics = materialize(
        look_up(
            delivery_metrics,
            "entity_id",
            tables.current(ADS),
            "assets.asset_id",
            how="inner",
        )
        .filter("asset_id IS NOT NULL")
        .select("asset_id", "entity_id", "day", "impressions", "clicks")
    )
    first_days = daily_metrics.groupBy("asset_id").agg(F.min("day").alias("first_day"))
    first_week_ctr = F.first("click_rate").over(
        Window.partitionBy("asset_id").orderBy("week_no")
    )
    return (
        join_on(daily_metrics, first_days, ["asset_id"])
        .groupBy(
            "asset_id", F.expr("int(datediff(day, first_day) DIV 7)").alias("week_no")
        )
        .agg(
            F.count_distinct("entity_id").alias("ad_count"),
            *totals.exact_sums("impressions", "clicks"),
        )
        .withColumn("click_rate", ratio("clicks", "impressions"))
        .withColumn("rate_vs_first", ratio("click_rate", first_week_ctr))
    )


def creative_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ads that share an asset or companion asset, directly or transitively.

    This links a rejected ad to all related ads. Logos are excluded because a whole account shares one.
    Families are the connected components of a graph with creatives as nodes and each ad as an edge
    between its asset and companion, which avoids generating ad pairs for heavily reused creatives.
    """
    ads = materialize(
        Tables(spark, data_dir)
        .current(ADS)
        .selectExpr(
            "id AS ad_id",
            "account_id",
            "status <=> 'REJECTED' AS is_rejected",
            "nullif(assets.asset_id, '') AS asset",
            "nullif(assets.companion_asset_id, '') AS companion",
        )
    )
    # Creatives are mostly shared within an account, so partition by account to merge edges early.
    edges = ads.filter("asset != companion").hint("rebalance", "account_id")
    components = connected_components(edges.select("asset", "companion"))
    labeled_ads = join_on(
        ads.withColumn("node", F.coalesce("asset", "companion")),
        components,
        ["node"],
        "left",
    )
    members = labeled_ads.selectExpr(
        "ad_id",
        "is_rejected",
        "coalesce(component, node) AS creative",
        "IF(node IS NULL, ad_id, NULL) AS lone_ad",
    )
    family_keys = ["creative", "lone_ad"]
    families = members.groupBy(*family_keys).agg(
        F.min("ad_id").alias("family_id"),
        F.count("*").alias("family_size"),
        F.count_if("is_rejected").alias("rejected_ads"),
    )
    return join_on(members, families, family_keys).select(
        "ad_id", "family_id", "family_size", "rejected_ads"
    )

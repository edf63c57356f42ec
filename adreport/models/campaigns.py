"""Campaign models: spend response curves and peer segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.functions.metrics import ratio
from adreport.operators.reports import compute_campaign_totals
from adreport.sources.tables import Tables
from adreport.streams import CAMPAIGN_REPORT


def spend_response_curves(
    spark: SparkSession, data_dir: str, min_days: int = 14
) -> DataFrame:
    """Fit ln(clicks) = intercept + elasticity * ln(spend) to each campaign's daily totals.

    An elasticity below 1 means diminishing returns: twice the spend buys less than twice the clicks.
    The fit is an ordinary aggregation, so all campaigns are fitted in one pass.
    """
    daily_totals = compute_campaign_totals(
        Tables(spark, data_dir).log(CAMPAIGN_REPORT), ["SPEND", "CLICKS"], "day"
    )
    regression_cols = F.log("clicks"), F.log("spend")
    clicks_vary = F.min("clicks") < F.max("clicks")
    return (
        daily_totals.filter("spend > 0 AND clicks > 0")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("day_count"),
            F.when(clicks_vary, F.regr_slope(*regression_cols))
            .otherwise(0.0)
            .alias("elasticity"),
            F.regr_intercept(*regression_cols).alias("intercept"),
            F.when(clicks_vary, F.regr_r2(*regression_cols)).alias("r_squared"),
            (F.min("spend") < F.max("spend")).alias("spend_varies"),
        )
        .filter(F.col("spend_varies") & (F.col("day_count") >= min_days))
        .drop("spend_varies")
    )


def campaign_segments(
    spark: SparkSession, data_dir: str, segments: int = 6
) -> DataFrame:
    """Cluster campaigns by size and engagement, so each can be benchmarked against its peers.

    Uses k-means on standardized features.
    """
    features = {
        "log_impressions": F.log("impressions"),
        "click_rate": ratio("clicks", "impressions"),
        "complete_rate": ratio("completes", "impressions"),
        "visit_rate": ratio("page_views", "impressions"),
    }
    report_log = Tables(spark, data_dir).log(CAMPAIGN_REPORT)
    totals = compute_campaign_totals(
        report_log, ["IMPRESSIONS", "CLICKS", "COMPLETES", "PAGE_VIEWS"]
    )
    campaigns = materialize(
        totals.filter("impressions > 0")
        .withColumns(features)
        .select("campaign_id", *features)
    )
    stats = campaigns.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    scaled_cols = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(features, stats)
        if stddev
    ]
    if not scaled_cols:
        return campaigns.withColumn("segment", F.lit(0))
    features_df = campaigns.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    kmeans = KMeans(k=segments, predictionCol="segment", maxIter=100, tol=0.005, seed=0)
    return kmeans.fit(features_df).transform(features_df).drop("features")

"""Predict the daily click rate of each ad.

The rate is a product of multipliers, one per factor. Factors are fitted from coarse to fine, each on
the residual of the previous ones. Levels with few clicks are shrunk towards 1 and unseen levels default
to 1, so a new ad gets the rate of its format, objective and call to action. The model is stored as
tables because the fine-grained factors have as many levels as there are ads.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.functions.metrics import as_doubles
from adreport.operators.hierarchy import ads_with_ad_sets, look_up
from adreport.operators.keys import join_on
from adreport.operators.runs import parse_date
from adreport.sinks.warehouse import Warehouse, replace
from adreport.sources.tables import Tables
from adreport.streams import AD_REPORT, AD_SETS, ADS, CAMPAIGNS, REPORT_KEY

FACTORS = {
    "placement": ["asset_format", "objective"],
    "call_to_action": ["call_to_action"],
    "fatigue": ["flight_week"],
    "asset": ["asset_id"],
    "ad": ["entity_id"],
}
# Prior strength: at this click count, a level's data and the prior multiplier of 1 have equal weight.
_PRIOR_CLICKS = 20
# Prior click rate, assumed before any impressions are observed.
_PRIOR_RATE = 0.005
# Later weeks share this week's multiplier, because creative fatigue has plateaued by then.
_LAST_FLIGHT_WEEK = 8


def click_examples(tables: Tables) -> DataFrame:
    """Return daily ad metrics with valid click counts, along with their factor columns."""
    ads = ads_with_ad_sets(tables.current(ADS), tables.current(AD_SETS))
    ads = look_up(ads, "campaign_id", tables.current(CAMPAIGNS), "objective")
    daily_metrics = tables.metrics(AD_REPORT, "IMPRESSIONS", "CLICKS")
    valid_metrics = daily_metrics.filter(
        "impressions > 0 AND clicks BETWEEN 0 AND impressions"
    )
    fields = (
        "asset_format",
        "objective",
        "assets.asset_id",
        "call_to_action.text AS call_to_action",
    )
    week = F.expr("datediff(day, flight_start) DIV 7")
    return look_up(valid_metrics, "entity_id", ads, *fields, "flight_start").select(
        *REPORT_KEY,
        *as_doubles("impressions", "clicks"),
        "asset_format",
        "objective",
        "call_to_action",
        F.when(week > _LAST_FLIGHT_WEEK, _LAST_FLIGHT_WEEK)
        .otherwise(week)
        .alias("flight_week"),
        "asset_id",
    )


def _with_predicted_rate(
    df: DataFrame, warehouse: Warehouse, base_rate: float, factors: Iterable[str]
) -> DataFrame:
    df = df.withColumn("rate", F.lit(base_rate))
    for factor in factors:
        df = join_on(
            df, warehouse.read(f"click_rate_{factor}"), FACTORS[factor], "left"
        )
        df = df.selectExpr(
            "* EXCEPT (rate, multiplier)", "rate * coalesce(multiplier, 1) AS rate"
        )
    return df


def train_click_rate(examples: DataFrame, warehouse: Warehouse) -> None:
    """Fit the multipliers and publish them to ``warehouse``."""
    factor_cols = [column for columns in FACTORS.values() for column in columns]
    sum_exprs = [F.sum(name).alias(name) for name in ("impressions", "clicks")]
    totals = materialize(examples.groupBy(*factor_cols).agg(*sum_exprs))
    impressions, clicks = (total or 0 for total in totals.agg(*sum_exprs).first())
    base_rate = (clicks + _PRIOR_RATE) / (impressions + 1)
    multiplier = (F.sum("clicks") + _PRIOR_CLICKS) / (
        F.expr("sum(impressions * rate)") + _PRIOR_CLICKS
    )
    fitted_factors: list[str] = []
    for factor, columns in FACTORS.items():
        by_level = _with_predicted_rate(
            totals, warehouse, base_rate, fitted_factors
        ).groupBy(*columns)
        warehouse.write(
            replace(
                f"click_rate_{factor}", by_level.agg(multiplier.alias("multiplier"))
            )
        )
        fitted_factors.append(factor)
    warehouse.publish(base_click_rate=base_rate)


def predict_click_rate(examples: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``predicted_rate`` from a published model."""
    predictions = _with_predicted_rate(
        examples, warehouse, warehouse.progress["base_click_rate"], FACTORS
    )
    return predictions.select(
        *examples.columns, F.least("rate", F.lit(1.0)).alias("predicted_rate")
    )


def click_rate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-11-15",
) -> DataFrame:
    """Train on daily ad metrics before ``cutoff``, save the model, and score the remaining days."""
    is_train = F.col("start_time") < F.lit(parse_date(cutoff))
    examples = materialize(click_examples(Tables(spark, data_dir)))
    warehouse = Warehouse(spark, output_dir)
    train_click_rate(examples.filter(is_train), warehouse)
    predictions = predict_click_rate(
        examples.filter(~is_train), Warehouse(spark, warehouse.root.path)
    )
    return predictions.select(*REPORT_KEY, "impressions", "clicks", "predicted_rate")

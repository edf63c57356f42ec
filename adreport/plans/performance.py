"""Campaign and ad performance metrics: ratios, trends, rankings, funnels and benchmarks.

Ratios are always computed from summed metrics. Averaging the source's daily ratios would
give low-volume and high-volume days equal weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.functions import totals
from adreport.functions.metrics import ratio
from adreport.functions.sketches import distinct_sketch
from adreport.functions.sql_text import with_pushdown_barrier
from adreport.operators.hierarchy import ads_with_ad_sets, look_up
from adreport.operators.reports import (
    aggregate_grouping_sets,
    compute_exact_campaign_totals,
    compute_campaign_totals,
)
from adreport.sinks.warehouse import save_table
from adreport.sources.tables import Tables
from adreport.streams import (
    AD_ACCOUNTS,
    AD_REPORT,
    AD_SETS,
    ADS,
    CAMPAIGN_REPORT,
    CAMPAIGNS,
)

FUNNELS = {
    "playback": (
        "STARTS",
        "FIRST_QUARTILES",
        "MIDPOINTS",
        "THIRD_QUARTILES",
        "COMPLETES",
    ),
    "purchase": ("PAGE_VIEWS", "ADD_TO_CART", "START_CHECKOUT", "PURCHASES"),
}
_COST_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def campaign_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's monthly efficiency ratios."""
    metric_names = (
        "SPEND",
        "CLICKS",
        "IMPRESSIONS",
        "COMPLETES",
        "STARTS",
        "LEADS",
        "PURCHASES",
        "REVENUE",
    )
    log = Tables(spark, data_dir).log(CAMPAIGN_REPORT)
    return compute_campaign_totals(log, metric_names, "month").select(
        "campaign_id",
        "month",
        "spend",
        ratio("clicks", "impressions").alias("click_rate"),
        ratio("completes", "starts").alias("completion_rate"),
        (1000 * ratio("spend", "impressions")).alias("cost_per_mille"),
        ratio("spend", "clicks").alias("cost_per_click"),
        ratio("spend", "leads").alias("cost_per_lead"),
        ratio("spend", "purchases").alias("customer_acquisition_cost"),
        ratio("revenue", "purchases").alias("average_order_value"),
        ratio("revenue", "spend").alias("return_on_ad_spend"),
    )


def _day_window_sql(start_offset: int, end_offset: int) -> str:
    """Build a per-campaign range window from calendar day offsets, where 0 is the current row's day.

    There is one row per campaign and day, so the number of days bounds the size of a window partition.
    """
    frame = f"RANGE BETWEEN {-start_offset:d} PRECEDING AND {-end_offset:d} PRECEDING"
    return f"OVER (PARTITION BY campaign_id ORDER BY day_no {frame})"


def _get_campaign_daily_totals(tables: Tables, *metric_names: str) -> DataFrame:
    daily_totals = compute_exact_campaign_totals(
        tables.log(CAMPAIGN_REPORT), metric_names, "day"
    )
    return daily_totals.withColumn("day_no", F.unix_date("day"))


def rolling_campaign_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's rolling 7- and 28-day spend, 7-day click rate and week-over-week spend ratio."""

    def rolling_sum(column: str, start_offset: int = -6, end_offset: int = 0) -> Column:
        return F.expr(
            totals.to_double(
                totals.sum_totals(column, _day_window_sql(start_offset, end_offset))
            )
        )

    daily_totals = _get_campaign_daily_totals(
        Tables(spark, data_dir), "SPEND", "CLICKS", "IMPRESSIONS"
    )
    trends = {
        "spend_7d": rolling_sum("spend"),
        "spend_28d": rolling_sum("spend", -27),
        "click_rate_7d": ratio(rolling_sum("clicks"), rolling_sum("impressions")),
        "week_ratio": ratio(rolling_sum("spend"), rolling_sum("spend", -13, -7)),
    }
    return daily_totals.withColumns(trends).select(
        "campaign_id", "day", *totals.totals_as_doubles("spend"), *trends
    )


def _twice_median_sql(sorted_array: str) -> str:
    """Build SQL for twice the median of sorted totals. Summing the two middle values avoids rounding."""
    return totals.add(
        *(
            f"get({sorted_array}, int((size({sorted_array}) - {offset}) DIV 2))"
            for offset in (0, 1)
        )
    )


def spend_anomalies(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = 28,
    min_days: int = 14,
    deviations: int = 6,
) -> DataFrame:
    """Flag daily spend outliers relative to each campaign's median over the lookback window.

    The threshold uses the median absolute deviation (MAD), so an earlier spike does not mask the next.
    """
    lookback_window = _day_window_sql(-lookback_days, -1)
    abs_deviations_sql = f"sort_array(transform(twice_history, each -> {totals.abs_diff('each', 'twice_median')}))"
    twice_history_sql = f"transform(history, each -> {totals.multiply(2, 'each')})"
    return (
        _get_campaign_daily_totals(Tables(spark, data_dir), "SPEND")
        .selectExpr(
            "*", f"sort_array(collect_list(spend) {lookback_window}) AS history"
        )
        .selectExpr(
            "*",
            "size(history) AS history_days",
            f"{totals.multiply(2, 'spend')} AS twice_spend",
        )
        .filter(F.col("history_days") >= min_days)
        .selectExpr(
            "*",
            f"{twice_history_sql} AS twice_history",
            with_pushdown_barrier(_twice_median_sql("history"), "twice_median"),
        )
        .selectExpr("*", with_pushdown_barrier(abs_deviations_sql, "twice_distances"))
        .selectExpr(
            "*",
            with_pushdown_barrier(
                _twice_median_sql("twice_distances"), "four_deviations"
            ),
        )
        .selectExpr(
            "*",
            with_pushdown_barrier(
                totals.abs_diff("twice_spend", "twice_median"), "twice_distance"
            ),
        )
        .filter(f"four_deviations > {totals.ZERO}")
        .filter(
            f"{totals.multiply(2, 'twice_distance')} > {totals.multiply(deviations, 'four_deviations')}"
        )
        .selectExpr(
            "campaign_id",
            "day",
            f"{totals.to_double('spend')} AS spend",
            "history_days",
            f"{totals.to_double('twice_median')} / 2 AS median_spend",
            f"{totals.to_double('four_deviations')} / 4 AS deviation",
            "IF(twice_spend > twice_median, 'spike', 'drop') AS direction",
        )
    )


def top_ads_per_account(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the top ads by spend for each account and month, with their share of total spend."""
    tables = Tables(spark, data_dir)
    group_keys = ["account_id", "month"]
    ad_spend = materialize(
        tables.metrics(AD_REPORT, "SPEND", "CLICKS")
        .groupBy(*group_keys, F.col("entity_id").alias("ad_id"))
        .agg(*totals.subtotals("spend"), *totals.exact_sums("clicks"))
        .filter(f"spend > {totals.ZERO}")
    )
    # Aggregate totals separately: a sum in this window would block rank limit pushdown below the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("spend"), "ad_id")
    ranked = ad_spend.withColumn("spend_rank", F.row_number().over(rank_window))
    account_totals = ad_spend.groupBy(*group_keys).agg(
        F.expr(f"{totals.sum_totals('spend')} AS total")
    )
    top_ads = ranked.filter(F.col("spend_rank") <= top).join(account_totals, group_keys)
    return look_up(top_ads, "ad_id", tables.current(ADS), "name AS ad_name").select(
        *group_keys,
        "spend_rank",
        "ad_id",
        "ad_name",
        *totals.totals_as_doubles("spend"),
        "clicks",
        ratio(*totals.totals_as_doubles("spend", "total")).alias("spend_share"),
    )


def _build_funnel_stage(funnel: str, stage_no: int) -> Column:
    stages = [stage.lower() for stage in FUNNELS[funnel]]
    stage_col = stages[stage_no - 1]
    return F.struct(
        F.lit(funnel).alias("funnel"),
        F.lit(stage_no).alias("stage_no"),
        F.lit(stage_col.upper()).alias("stage"),
        F.col(stage_col).alias("total"),
        ratio(stage_col, stages[stage_no - 2] if stage_no > 1 else F.lit(None)).alias(
            "step_rate"
        ),
        ratio(stage_col, stages[0]).alias("overall_rate"),
    )


def delivery_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute playback and purchase funnel conversion rates by ad format and objective."""
    tables = Tables(spark, data_dir)
    metric_names = [stage for stages in FUNNELS.values() for stage in stages]
    metric_cols = [name.lower() for name in metric_names]
    ads = ads_with_ad_sets(tables.current(ADS), tables.current(AD_SETS))
    ads = look_up(ads, "campaign_id", tables.current(CAMPAIGNS), "objective")
    per_ad = (
        tables.metrics(AD_REPORT, *metric_names)
        .groupBy("entity_id")
        .agg(*totals.partial_sums(*metric_cols))
    )
    stage_structs = [
        _build_funnel_stage(name, i + 1)
        for name, stages in FUNNELS.items()
        for i in range(len(stages))
    ]
    return (
        look_up(per_ad, "entity_id", ads, "asset_format", "objective")
        .groupBy("asset_format", "objective")
        .agg(*totals.final_sums(*metric_cols))
        .select("asset_format", "objective", F.inline(F.array(*stage_structs)))
    )


def approx_delivering_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct count of ads with impressions by account, by month, by both and in total.

    Distinct counts are not additive, but HLL sketches can be merged. One sketch per account and month is
    written to ``delivering_ad_sketches``, and every grouping level is aggregated from those.
    """
    sketches = (
        Tables(spark, data_dir)
        .metrics(AD_REPORT, "IMPRESSIONS")
        .filter("impressions > 0")
        .groupBy("account_id", "month")
        .agg(
            F.count("*").alias("report_rows"), distinct_sketch("entity_id").alias("ads")
        )
    )
    grouping_sets = {
        "account_month": ["account_id", "month"],
        "account": ["account_id"],
        "month": ["month"],
        "total": [],
    }
    estimate = F.hll_sketch_estimate(F.hll_union_agg("ads")).alias("delivering_ads")
    saved_sketches = save_table(sketches, output_dir, "delivering_ad_sketches")
    return aggregate_grouping_sets(
        saved_sketches,
        grouping_sets,
        F.sum("report_rows").alias("report_rows"),
        estimate,
    ).select("level", "account_id", "month", "report_rows", "delivering_ads")


def approx_cpm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily ad CPM (cost per thousand impressions) by currency and ad format.

    The quantiles come from mergeable summaries and have a rank error of at most 0.01%.
    """
    tables = Tables(spark, data_dir)
    paid_rows = tables.metrics(AD_REPORT, "SPEND", "IMPRESSIONS").filter(
        "spend > 0 AND impressions > 0"
    )
    daily_cpm = paid_rows.select(
        "entity_id", "account_id", (1000 * ratio("spend", "impressions")).alias("cost")
    )
    ads = ads_with_ad_sets(tables.current(ADS), tables.current(AD_SETS))
    daily_cpm = look_up(daily_cpm, "entity_id", ads, "asset_format")
    daily_cpm = look_up(
        daily_cpm, "account_id", tables.current(AD_ACCOUNTS), "currency_code"
    )
    quantiles = F.percentile_approx("cost", list(_COST_QUANTILES.values()), 10_000)
    return daily_cpm.groupBy("currency_code", "asset_format").agg(
        F.count("*").alias("report_rows"),
        *(quantiles[index].alias(name) for index, name in enumerate(_COST_QUANTILES)),
    )

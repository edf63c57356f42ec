"""Daily report jobs for analytics and finance: reshaping, enrichment, rollups and reconciliation.

Amounts are summed and compared with exact arithmetic, and cast to double only in the output.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.functions import totals
from adreport.functions.text import ascii_upper, null_if_empty
from adreport.operators import reports
from adreport.operators.hierarchy import ads_with_ad_sets, look_up
from adreport.operators.keys import join_on, union_all
from adreport.operators.runs import DEFAULT_WINDOW, DateWindow
from adreport.sinks.warehouse import save_table
from adreport.sources.tables import Tables
from adreport.streams import (
    AD_ACCOUNTS,
    AD_REPORT,
    AD_SETS,
    ADDITIVE_METRICS,
    ADS,
    CAMPAIGN_REPORT,
    CAMPAIGNS,
    REPORT_KEY,
    REPORT_STREAMS,
)


def scoped_report_extract(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_WINDOW.start,
    end: str = DEFAULT_WINDOW.end,
    entity_type: str = "CAMPAIGN",
    metrics: Sequence[str] = ("IMPRESSIONS", "CLICKS", "SPEND", "SIGN_UPS"),
) -> DataFrame:
    """Extract a report filtered by date window, entity type, listed parents and metrics."""
    reports_by_type = {report.entity_type: report for report in REPORT_STREAMS}
    if entity_type not in reports_by_type:
        raise ValueError(
            f"unknown entity type {entity_type!r}; choose from {list(reports_by_type)}"
        )
    tables = Tables(spark, data_dir)
    report = reports_by_type[entity_type]
    report_log = tables.log(report)
    parent_log = tables.log(report.parent)
    extract = reports.extract_report(
        report_log, parent_log, DateWindow(start, end), entity_type, metrics
    )
    return extract.select(*REPORT_KEY, "account_id", "stats")


def ad_report_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the current ad report into one row per ad, day and metric.

    Unknown and duplicate metric entries are written to ``ignored_ad_metrics``.
    """
    report_df = (
        Tables(spark, data_dir)
        .current(AD_REPORT)
        .select(*REPORT_KEY, "account_id", "stats")
    )
    entries = reports.explode_stats(materialize(report_df))
    save_table(entries.filter("rule IS NOT NULL"), output_dir, "ignored_ad_metrics")
    return entries.filter("rule IS NULL").select(
        *REPORT_KEY, "field_type", "account_id", reports.report_day(), "field_value"
    )


def campaign_report_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the current campaign report to one column per metric, preserving exact values."""
    report_df = Tables(spark, data_dir).current(CAMPAIGN_REPORT)
    return reports.stats_to_columns(
        report_df.select(
            *REPORT_KEY, "account_id", "entity_name", reports.report_day(), "stats"
        )
    )


def enriched_campaign_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily campaign table, with each campaign's current name, objective and currency.

    Rows with no matching campaign are retained, so the totals match the source report.
    """
    tables = Tables(spark, data_dir)
    metric_cols = ("impressions", "clicks", "spend", "sign_ups")
    campaign_days = (
        tables.metrics(CAMPAIGN_REPORT, *map(str.upper, metric_cols))
        .groupBy(F.col("entity_id").alias("campaign_id"), "day")
        .agg(F.count("*").alias("report_rows"), *totals.exact_sums(*metric_cols))
    )
    campaigns = tables.current(CAMPAIGNS).withColumnRenamed("name", "campaign_name")
    campaigns = look_up(
        campaigns, "account_id", tables.current(AD_ACCOUNTS), "currency_code"
    )
    attribute_cols = (
        "campaign_name",
        "status",
        "objective",
        "account_id",
        "currency_code",
    )
    enriched = look_up(campaign_days, "campaign_id", campaigns, *attribute_cols).select(
        "campaign_id", "day", *attribute_cols, "report_rows", *metric_cols
    )
    return save_table(enriched, output_dir, "campaign_days")


def _with_campaign_id(tables: Tables, ad_days: DataFrame) -> DataFrame:
    ads = ads_with_ad_sets(tables.current(ADS), tables.current(AD_SETS))
    return look_up(ad_days, "entity_id", ads, "campaign_id")


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the additive ad metrics by day, campaign, account and currency.

    The grand total is omitted because it would mix currencies.
    """
    tables = Tables(spark, data_dir)
    metric_cols = [name.lower() for name in ADDITIVE_METRICS]
    ad_days = _with_campaign_id(tables, tables.metrics(AD_REPORT, *ADDITIVE_METRICS))
    ad_days = look_up(
        ad_days, "account_id", tables.current(AD_ACCOUNTS), "currency_code"
    )
    keys = ["currency_code", "account_id", "campaign_id", "day"]
    ad_days = materialize(ad_days.select(*keys, "entity_id", *metric_cols))
    levels = {
        "day": keys,
        "campaign": keys[:3],
        "account": keys[:2],
        "currency": keys[:1],
    }

    # Compute the distinct count separately to avoid shuffling every sum by ad, once per level.
    daily = ad_days.groupBy(*keys).agg(
        F.count("*").alias("report_rows"), *totals.partial_sums(*metric_cols)
    )
    report_rows = F.sum("report_rows").alias("report_rows")
    sums = reports.aggregate_grouping_sets(
        daily, levels, report_rows, *totals.final_sums(*metric_cols)
    )
    ad_count = F.count_distinct("entity_id").alias("ad_count")
    daily_counts = ad_days.groupBy(*keys).agg(F.lit("day").alias("level"), ad_count)
    upper_levels = {name: columns for name, columns in levels.items() if name != "day"}
    upper_counts = reports.aggregate_grouping_sets(
        ad_days.select(*keys[:3], "entity_id").distinct(), upper_levels, ad_count
    )
    return join_on(
        sums, union_all([daily_counts, upper_counts]), ["level", *keys]
    ).select("level", *keys, "report_rows", "ad_count", *metric_cols)


def reconcile_ads_to_campaigns(
    spark: SparkSession, data_dir: str, spend_tolerance: str = "0.01"
) -> DataFrame:
    """Reconcile each campaign's daily metrics against the sum of its ad-level metrics.

    Ad rows with no matching campaign are grouped under a null ``campaign_id``.
    """
    tables = Tables(spark, data_dir)
    metric_cols = ("spend", "impressions", "clicks")
    metrics = [metric.upper() for metric in metric_cols]
    sources = {
        "ads": _with_campaign_id(tables, tables.metrics(AD_REPORT, *metrics)),
        "campaign": tables.metrics(CAMPAIGN_REPORT, *metrics).withColumnRenamed(
            "entity_id", "campaign_id"
        ),
    }
    combined = union_all(
        df.selectExpr(
            "campaign_id",
            "day",
            *(f"{metric} AS {source}_{metric}" for metric in metric_cols),
        )
        for source, df in sources.items()
    )
    sum_cols = [f"{source}_{metric}" for metric in metric_cols for source in sources]
    counts_match = F.expr(
        "ads_impressions = campaign_impressions AND ads_clicks = campaign_clicks"
    )
    tolerance = totals.of(f"{Decimal(str(spend_tolerance)):f}")
    spend_matches = F.expr(
        f"{totals.abs_diff('ads_spend', 'campaign_spend')} <= {tolerance}"
    )
    match_status = (
        F.when(F.col("campaign_spend.whole").isNull(), "ads_only")
        .when(F.col("ads_spend.whole").isNull(), "campaign_only")
        .when(counts_match & spend_matches, "match")
        .otherwise("mismatch")
    )
    return (
        combined.groupBy("campaign_id", "day")
        .agg(*totals.subtotals(*sum_cols))
        .select(
            "campaign_id",
            "day",
            *totals.totals_as_doubles(*sum_cols),
            match_status.alias("verdict"),
        )
    )


def purchase_order_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative spend per account and purchase order.

    Order numbers are entered manually, so they are trimmed and uppercased before grouping.
    """
    tables = Tables(spark, data_dir)
    normalized_order = null_if_empty(ascii_upper(F.trim("purchase_order")))
    campaigns = tables.current(CAMPAIGNS).withColumn("purchase_order", normalized_order)
    campaign_months = (
        tables.metrics(CAMPAIGN_REPORT, "SPEND")
        .groupBy("account_id", "entity_id", "month")
        .agg(*totals.subtotals("spend"))
    )
    monthly = (
        look_up(campaign_months, "entity_id", campaigns, "purchase_order")
        .groupBy("account_id", "purchase_order", "month")
        .agg(F.count("*").alias("campaign_count"), *totals.merge_subtotals("spend"))
    )
    cumulative_window = "OVER (PARTITION BY account_id, purchase_order ORDER BY month)"
    monthly = monthly.withColumn(
        "spend_to_date", F.expr(totals.sum_totals("spend", cumulative_window))
    )
    return look_up(
        monthly, "account_id", tables.current(AD_ACCOUNTS), "currency_code"
    ).select(
        "account_id",
        "purchase_order",
        "month",
        "currency_code",
        "campaign_count",
        *totals.totals_as_doubles("spend", "spend_to_date"),
    )

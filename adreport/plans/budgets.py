"""Jobs that compare spend and delivery against budgets and flight dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.functions import totals
from adreport.functions.metrics import as_doubles, from_micros, ratio
from adreport.operators.hierarchy import (
    ad_set_daily_spend,
    ads_with_ad_sets,
    look_up,
    with_lifetime_budget,
)
from adreport.operators.intervals import with_effective_version
from adreport.operators.keys import LOG_ORDER
from adreport.sources.tables import Tables
from adreport.streams import AD_REPORT, AD_SETS, ADS


def _load_daily_spend(tables: Tables) -> DataFrame:
    return ad_set_daily_spend(tables.metrics(AD_REPORT, "SPEND"), tables.current(ADS))


def lifetime_budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's cumulative spend with the lifetime budget paced evenly over the flight.

    A ``pace`` above 1 means that the budget will run out before the flight ends.
    """
    tables = Tables(spark, data_dir)
    flights = with_lifetime_budget(tables.current(AD_SETS)).filter(
        "start_time < end_time"
    )
    flight_fields = (
        "budget",
        "unix_micros(start_time) AS begins",
        "unix_micros(end_time) AS ends",
    )
    daily_spend = look_up(
        _load_daily_spend(tables), "ad_set_id", flights, *flight_fields, how="inner"
    )
    elapsed_fraction = "(unix_micros(timestamp(day + 1)) - begins) / (ends - begins)"
    cumulative_cols = {
        "spend_to_date": F.expr(
            totals.sum_totals("spend", "OVER (PARTITION BY ad_set_id ORDER BY day)")
        ),
        "planned_to_date": F.expr(
            f"double(budget) * greatest(0, least(1, {elapsed_fraction}))"
        ),
    }
    return daily_spend.withColumns(cumulative_cols).select(
        "ad_set_id",
        "day",
        *as_doubles("budget"),
        *totals.totals_as_doubles("spend", "spend_to_date"),
        "planned_to_date",
        ratio(*totals.totals_as_doubles("spend_to_date"), "planned_to_date").alias(
            "pace"
        ),
        F.expr(f"spend_to_date > {totals.of('budget')} AS over_budget"),
    )


def daily_budget_overspend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an ad set's spend exceeded its daily budget.

    Budgets change over time, so each day is joined to the ad set version effective on that day.
    """
    tables = Tables(spark, data_dir)
    order_cols = ["updated_at", *LOG_ORDER]
    version = F.struct(
        "record_id", "budget.type", from_micros("budget.micro_amount").alias("budget")
    )
    log = tables.log(AD_SETS).filter("id IS NOT NULL")
    versions = log.select(
        F.col("id").alias("ad_set_id"), *order_cols, version.alias("version")
    )
    return (
        with_effective_version(
            _load_daily_spend(tables), versions, "ad_set_id", order_cols
        )
        .withColumn("allowed", F.expr(totals.of("version.budget")))
        .filter("version.type = 'DAILY' AND version.budget > 0 AND spend > allowed")
        .selectExpr(
            "ad_set_id",
            "day",
            "version.record_id AS version_record_id",
            "double(version.budget) AS budget",
            f"{totals.to_double('spend')} AS spend",
            f"{totals.to_double(totals.subtract('spend', 'allowed'))} AS overspend",
        )
    )


def delivery_outside_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads that were delivered and charged before their flight began or after it ended."""
    tables = Tables(spark, data_dir)
    ads = ads_with_ad_sets(tables.current(ADS), tables.current(AD_SETS))
    delivery_metrics = (
        tables.metrics(AD_REPORT, "IMPRESSIONS", "SPEND")
        .filter("impressions > 0")
        .withColumnRenamed("entity_id", "ad_id")
        .drop("account_id")
    )
    side_sql = "CASE WHEN end_time <= flight_start THEN 'before' WHEN start_time >= flight_end THEN 'after' END"
    return (
        look_up(
            delivery_metrics,
            "ad_id",
            ads,
            "account_id",
            "flight_start",
            "flight_end",
            how="inner",
        )
        .withColumn("side", F.expr(side_sql))
        .filter("side IS NOT NULL")
        .groupBy("ad_id", "side", "account_id")
        .agg(
            F.count("*").alias("report_rows"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            *totals.exact_sums("impressions", "spend"),
        )
    )

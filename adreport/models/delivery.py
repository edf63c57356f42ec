"""Forecast each campaign's daily impressions.

Delivery mostly changes because ad sets start and end, and those dates are known in advance. The
forecast is the product of the campaign's recent impressions per active ad set, the number of ad sets
scheduled for the day, and a day-of-week seasonality factor shared by all campaigns.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adreport.folders import materialize
from adreport.functions.metrics import ratio
from adreport.operators.reports import compute_campaign_totals
from adreport.operators.runs import DateWindow, parse_date
from adreport.sources.tables import Tables
from adreport.streams import AD_SETS, CAMPAIGN_REPORT

_HISTORY_DAYS = 28
_DAYS_PER_WEEK = 7
# Half-life of the exponential decay used to weight past observations.
_HALF_LIFE_DAYS = 7


def _count_active_ad_sets(
    ad_sets: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count in-flight ad sets per campaign and day, prorated by the fraction of the day they run."""
    overlap_seconds = """least(unix_seconds(end_time), unix_seconds(timestamp(day + 1)))
        - greatest(unix_seconds(start_time), unix_seconds(timestamp(day)))"""
    return (
        ad_sets.withColumn(
            "day", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .selectExpr("campaign_id", "day", f"({overlap_seconds}) / 86400 AS running")
        .filter("running > 0")
        .groupBy("campaign_id", "day")
        .agg(F.sum("running").alias("running"))
    )


def _build_calendar(
    report_log: DataFrame, ad_sets: DataFrame, first_day: date
) -> DataFrame:
    """Build a date spine of history and forecast days for campaigns with a report row in the prior week.

    ``ahead`` is the offset in days from ``first_day``, and ``observed`` is null from that day on.
    """
    start_date = first_day - timedelta(_HISTORY_DAYS)
    end_date = first_day + timedelta(_DAYS_PER_WEEK - 1)
    in_date_range = DateWindow(str(start_date), str(end_date + timedelta(1))).contains(
        "start_time"
    )
    day_offset = F.datediff("day", F.lit(first_day))
    daily_totals = compute_campaign_totals(
        report_log.filter(in_date_range), ["IMPRESSIONS"], "day"
    )
    by_day = F.map_from_entries(
        F.collect_list(F.struct("day", F.col("impressions").cast("double")))
    )
    return (
        daily_totals.groupBy("campaign_id")
        .agg(
            by_day.alias("by_day"),
            F.bool_or(day_offset.between(-_DAYS_PER_WEEK, -1)).alias("is_running"),
        )
        .filter("is_running")
        .withColumn("day", F.explode(F.sequence(F.lit(start_date), F.lit(end_date))))
        .select(
            "campaign_id",
            "day",
            day_offset.alias("ahead"),
            F.expr("by_day[day] AS impressions"),
        )
        .withColumn("observed", F.when(F.col("ahead") < 0, F.col("impressions")))
        .join(
            _count_active_ad_sets(ad_sets, start_date, end_date),
            ["campaign_id", "day"],
            "left",
        )
    )


def _weekday_factors(calendar: DataFrame) -> DataFrame:
    """Compute day-of-week factors relative to each campaign's average day. Returns at most seven rows."""
    per_ad_set = F.when(F.col("observed") > 0, ratio("observed", "running"))
    ratio_to_mean = ratio(
        per_ad_set, F.avg(per_ad_set).over(Window.partitionBy("campaign_id"))
    )
    # Smooth towards 1 with a week of pseudo-observations to avoid overitting to a few campaigns.
    factor = (F.coalesce(F.sum("relative"), F.lit(0)) + _DAYS_PER_WEEK) / (
        F.count("relative") + _DAYS_PER_WEEK
    )
    daily_ratios = calendar.select(
        F.weekday("day").alias("weekday"), ratio_to_mean.alias("relative")
    )
    return daily_ratios.groupBy("weekday").agg(factor.alias("factor"))


def campaign_delivery_forecast(
    spark: SparkSession, data_dir: str, first_day: str = "2025-12-01"
) -> DataFrame:
    """Forecast daily impressions of every active campaign for the week starting on ``first_day``.

    Only earlier report days are used. For evaluation, the result also includes the actual impressions,
    where available, and the previous week's daily mean as a baseline.
    """
    tables = Tables(spark, data_dir)
    calendar = materialize(
        _build_calendar(
            tables.log(CAMPAIGN_REPORT), tables.current(AD_SETS), parse_date(first_day)
        )
    )
    campaign_window = Window.partitionBy("campaign_id")
    # Treat a campaign as always active if it only delivered outside its known ad set flights.
    follows_flights = F.bool_or(
        F.expr("observed IS NOT NULL AND running IS NOT NULL")
    ).over(campaign_window)
    active_count = F.when(follows_flights, F.coalesce("running", F.lit(0))).otherwise(1)
    weight = f"IF(observed IS NOT NULL AND exposure > 0, pow(2, ahead / {_HALF_LIFE_DAYS}), 0)"
    level = ratio(
        *(
            F.expr(f"sum({weight} * {column})").over(campaign_window)
            for column in ("observed", "exposure")
        )
    )
    last_week_total = F.sum(
        F.when(F.col("ahead") >= -_DAYS_PER_WEEK, F.col("observed"))
    ).over(campaign_window)
    return (
        calendar.withColumn("weekday", F.weekday("day"))
        .join(F.broadcast(_weekday_factors(calendar)), "weekday")
        .withColumn("exposure", active_count * F.col("factor"))
        .withColumns({"level": level, "last_week": last_week_total})
        .filter("ahead >= 0")
        .selectExpr(
            "campaign_id",
            "day",
            "coalesce(impressions, 0) AS actual_impressions",
            f"last_week / {_DAYS_PER_WEEK} AS baseline_impressions",
            "greatest(level * exposure, 0) AS forecast_impressions",
        )
    )

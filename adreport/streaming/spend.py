"""Live totals and budget alerts from a stream of ad report rows.

The source restates days, so a streaming sum would count a day once per fetch. These queries store
the latest metrics for each ad and day, and re-aggregate only the keys affected by a micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adreport.folders import materialize
from adreport.functions import totals
from adreport.functions.metrics import as_doubles
from adreport.operators.hierarchy import look_up, with_lifetime_budget
from adreport.operators.keys import LOG_ORDER, join_on, hint_lookup_join, union_all
from adreport.operators.reports import get_metric_versions, report_day
from adreport.sinks.growing_tables import PartitionedTable
from adreport.sinks.layout import Layout
from adreport.sinks.stream_tables import get_stream_table
from adreport.sinks.warehouse import Warehouse
from adreport.streaming.runner import start, with_commit_no
from adreport.streams import AD_REPORT, REPORT_KEY

_TOTAL_METRICS = ("impressions", "clicks", "spend", "revenue")
_ACCOUNT_DAY_KEY = ["account_id", "day"]
_ALERT_KEY = ["ad_set_id", "threshold_percent"]

_ACCOUNT_DAY_LAYOUT = Layout(
    {"month": "trunc(day, 'month')"},
    ["account_id"],
    keys=_ACCOUNT_DAY_KEY,
    order=["commit_no"],
)
# An alert needs the full history of an ad set's ads, so bucket by ad instead of partitioning by month.
_AD_DAY_LAYOUT = Layout(
    hashed=["entity_id"], buckets=16, keys=REPORT_KEY, order=LOG_ORDER
)
_ALERT_LAYOUT = Layout(hashed=["ad_set_id"], keys=_ALERT_KEY, order=["commit_no"])


def _update_totals(batch: DataFrame, warehouse: Warehouse) -> None:
    """Update the totals by retracting the previous metrics for the batch's keys and adding the latest."""
    ad_days = get_stream_table(warehouse, AD_REPORT, "totaled_ad_days", LOG_ORDER)
    incoming = materialize(
        get_metric_versions(batch, [name.upper() for name in _TOTAL_METRICS])
    )
    previous = ad_days.related(incoming, REPORT_KEY)
    latest = ad_days.layout.resolve(previous.unionByName(incoming)).withColumn(
        "report_rows", F.lit(1)
    )
    retractions = previous.withColumns(
        {"report_rows": F.lit(-1), **{name: -F.col(name) for name in _TOTAL_METRICS}}
    )
    report_rows = F.sum("report_rows").alias("report_rows")
    deltas = latest.unionByName(retractions).groupBy("account_id", report_day())
    deltas = materialize(deltas.agg(report_rows, *totals.subtotals(*_TOTAL_METRICS)))

    totals_table = PartitionedTable(warehouse, "account_days", _ACCOUNT_DAY_LAYOUT)
    new_totals = union_all(
        [deltas, totals_table.related(deltas, _ACCOUNT_DAY_KEY)]
    ).groupBy(*_ACCOUNT_DAY_KEY)
    new_totals = new_totals.agg(report_rows, *totals.merge_subtotals(*_TOTAL_METRICS))
    warehouse.write(
        ad_days.merge(incoming),
        totals_table.merge(with_commit_no(new_totals, warehouse)),
    )


def total_account_days(
    rows: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily totals per account. A restated ad day replaces its earlier metrics."""
    return start(rows, "account_days", output_dir, _update_totals, interval)


def account_days(warehouse: Warehouse) -> DataFrame:
    """Return the daily account totals written by ``total_account_days``."""
    daily_totals = warehouse.read("account_days").filter("report_rows > 0")
    return daily_totals.select(
        "account_id", "day", "report_rows", *totals.totals_as_doubles(*_TOTAL_METRICS)
    )


def reached_thresholds(ad_days: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return one row per ad set and ``budget`` threshold reached, with the day it was first crossed."""
    cumulative_window = "OVER (PARTITION BY ad_set_id ORDER BY day)"
    return (
        ad_days.groupBy("ad_set_id", "budget", report_day())
        .agg(*totals.subtotals("spend"))
        .withColumn(
            "spend_to_date", F.expr(totals.sum_totals("spend", cumulative_window))
        )
        .withColumn("threshold_percent", F.explode(F.lit(list(percents))))
        .withColumn("threshold", F.expr(totals.of("budget * threshold_percent * 0.01")))
        .groupBy(*_ALERT_KEY, "budget", "threshold")
        .agg(
            F.expr("min(IF(spend_to_date >= threshold, day, NULL)) AS crossed_on"),
            F.expr(totals.sum_totals("spend")).alias("total_spend"),
        )
        .filter("total_spend >= threshold")
        .select(
            *_ALERT_KEY,
            "crossed_on",
            *as_doubles("budget"),
            *totals.totals_as_doubles("total_spend"),
        )
    )


def _update_alerts(
    batch: DataFrame, warehouse: Warehouse, ads: DataFrame, percents: Sequence[int]
) -> None:
    ad_days = PartitionedTable(warehouse, "budgeted_ad_days", _AD_DAY_LAYOUT)
    incoming = materialize(get_metric_versions(batch, ["SPEND"]))
    warehouse.write(ad_days.merge(incoming))
    ad_ids = incoming.select("entity_id").distinct()
    ad_set_ids = (
        look_up(ad_ids, "entity_id", ads, "ad_set_id", how="inner")
        .select("ad_set_id")
        .distinct()
    )
    affected_ads = materialize(
        join_on(
            ads.withColumnRenamed("id", "entity_id"), ad_set_ids, ["ad_set_id"], "semi"
        )
    )
    budgeted_ads = affected_ads.filter("budget IS NOT NULL")
    budgeted_ad_days = ad_days.related(budgeted_ads, ["entity_id"])
    daily_spend = join_on(
        budgeted_ad_days,
        hint_lookup_join(budgeted_ads, budgeted_ads.count()),
        ["entity_id"],
    )
    current_alerts = materialize(reached_thresholds(daily_spend, percents)).withColumn(
        "stands", F.lit(True)
    )

    alerts_table = PartitionedTable(warehouse, "budget_alerts", _ALERT_LAYOUT)
    stored_alerts = alerts_table.related(
        affected_ads.select("ad_set_id"), ["ad_set_id"]
    )
    previous_alerts = union_all([current_alerts.limit(0), stored_alerts]).filter(
        "stands"
    )
    withdrawn_alerts = join_on(
        previous_alerts, current_alerts, _ALERT_KEY, "anti"
    ).withColumn("stands", F.lit(False))
    events = union_all(
        [join_on(current_alerts, previous_alerts, _ALERT_KEY, "anti"), withdrawn_alerts]
    )
    events = events.withColumn(
        "event", F.expr("IF(stands, 'raised', 'withdrawn')")
    ).drop("stands")
    event_log = PartitionedTable(
        warehouse, "budget_alert_events", Layout({"commit_range": "commit_no DIV 1024"})
    )
    warehouse.write(
        alerts_table.merge(
            with_commit_no(union_all([current_alerts, withdrawn_alerts]), warehouse)
        ),
        event_log.merge(with_commit_no(events, warehouse)),
    )


def watch_budgets(
    rows: DataFrame,
    ads: DataFrame,
    ad_sets: DataFrame,
    output_dir: str,
    interval: str | None = None,
    percents: Sequence[int] = (80, 100),
) -> StreamingQuery:
    """Maintain ``budget_alerts`` for ad sets that have spent a given percentage of their lifetime budget.

    ``ads`` and ``ad_sets`` are snapshots of the current rows, read once at startup. A micro-batch
    re-evaluates only the ad sets it has rows for, so a budget change takes effect with the ad set's next
    row. A restatement can move spend back below a threshold, so ``budget_alert_events`` logs both raised
    and withdrawn alerts.
    """
    ads = look_up(
        ads.select("id", "ad_set_id"),
        "ad_set_id",
        with_lifetime_budget(ad_sets),
        "budget",
    )
    process_batch = partial(_update_alerts, ads=materialize(ads), percents=percents)
    return start(rows, "budget_alerts", output_dir, process_batch, interval)


def budget_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the active alerts written by ``watch_budgets``."""
    return (
        warehouse.read("budget_alerts")
        .filter("stands")
        .drop("stands", "commit_no", "bucket")
    )

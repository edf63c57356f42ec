"""Jobs that track changes to entities and metrics between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import materialize, scratch_scope
from adreport.functions import totals
from adreport.functions.metrics import metric, ratio
from adreport.operators.keys import LOG_ORDER, latest_by_key, union_streams
from adreport.operators.ordering import build_ordered_groups
from adreport.operators.reports import drop_null_keys, get_metric_versions, report_month
from adreport.operators.runs import parse_date
from adreport.operators.snapshots import get_latest_snapshots, diff_snapshots
from adreport.sinks.warehouse import save_table
from adreport.sources.tables import Tables
from adreport.streams import (
    AD_REPORT,
    AD_SETS,
    ADDITIVE_METRICS,
    CAMPAIGN_REPORT,
    ENTITY_STREAMS,
    REPORT_KEY,
)

_LAGGING_METRICS = (
    "IMPRESSIONS",
    "CLICKS",
    "PAGE_VIEWS",
    "LEADS",
    "SIGN_UPS",
    "PURCHASES",
)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entities added, removed or changed between each account's last two completed runs."""
    tables = Tables(spark, data_dir)
    logs = {stream: tables.log(stream) for stream in ENTITY_STREAMS}
    run_pairs = materialize(
        get_latest_snapshots(logs.values(), tables.runs(), 2)
        .groupBy("account_id")
        .agg(
            F.max_by("run_id", "recency").alias("old_run_id"),
            F.min_by("run_id", "recency").alias("new_run_id"),
        )
        .filter("old_run_id != new_run_id")
    )
    return union_streams(
        logs, lambda stream: diff_snapshots(logs[stream], stream, run_pairs)
    )


@scratch_scope()
def ad_set_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each ad set's status, delivery, bid and budget from its snapshots."""
    state = F.struct(
        "status",
        "delivery",
        "bid_micro_amount",
        F.col("budget.micro_amount").alias("budget_micro_amount"),
        F.col("budget.type").alias("budget_type"),
    )
    log = Tables(spark, data_dir).log(AD_SETS).filter("id IS NOT NULL")
    snapshots = log.select(
        F.col("id").alias("ad_set_id"), *LOG_ORDER, state.alias("state")
    )
    deduped_snapshots = latest_by_key(
        snapshots, ["ad_set_id", "fetched_at"], ["record_id"]
    )
    is_change = ~F.col("state").eqNullSafe(F.col("state_before"))
    versioned_snapshots = (
        build_ordered_groups(deduped_snapshots, ["ad_set_id"], ["fetched_at"])
        .with_previous(state_before=F.col("state"))
        .with_running_sums(version_no=is_change.cast("int"))
        .rows
    )
    versions = materialize(
        versioned_snapshots.groupBy(
            "ad_set_id", F.col("version_no").cast("int").alias("version_no"), "state"
        ).agg(
            F.min("fetched_at").alias("valid_from"), F.count("*").alias("observations")
        )
    )
    end_times = versions.selectExpr(
        "ad_set_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    history = versions.join(end_times, ["ad_set_id", "version_no"], "left").select(
        "ad_set_id", "version_no", "state.*", "valid_from", "valid_to", "observations"
    )
    return save_table(history, output_dir, "ad_set_history")


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the additive campaign metrics restated between consecutive fetches of the same report day."""
    metric_values = F.array(*map(metric, ADDITIVE_METRICS)).alias("values")
    log = drop_null_keys(Tables(spark, data_dir).log(CAMPAIGN_REPORT))
    versions = log.select(*REPORT_KEY, *LOG_ORDER, metric_values).dropDuplicates(
        [*REPORT_KEY, *LOG_ORDER]
    )
    zipped_metrics = F.arrays_zip(
        F.lit(list(ADDITIVE_METRICS)), "previous.values", "values"
    )
    return (
        build_ordered_groups(versions, REPORT_KEY, LOG_ORDER)
        .with_previous(previous=F.struct("record_id", "values"))
        .rows.filter("previous.values != values")
        .select(
            "*", F.inline(zipped_metrics).alias("field_type", "old_value", "new_value")
        )
        .filter("NOT old_value <=> new_value")
        .selectExpr(
            "record_id",
            "field_type",
            "entity_id",
            "start_time",
            "fetched_at",
            "previous.record_id AS previous_record_id",
            "old_value",
            "new_value",
        )
    )


def spend_as_of_close(
    spark: SparkSession, data_dir: str, close: str = "2025-12-01"
) -> DataFrame:
    """Compute monthly spend as of midnight UTC on ``close`` and reconcile it with current spend.

    Closed spend, restatements of closed days and late-arriving spend sum to current spend.
    """
    close_ts = F.lit(parse_date(close)).cast("timestamp")
    versions = get_metric_versions(Tables(spark, data_dir).log(AD_REPORT), ["SPEND"])
    sort_key = F.struct(*LOG_ORDER)
    spend_by_key = (
        versions.filter(F.col("start_time") < close_ts)
        .groupBy(*REPORT_KEY)
        .agg(
            F.max_by(F.struct("account_id", "spend"), sort_key).alias("now"),
            F.max_by("spend", F.when(F.col("fetched_at") < close_ts, sort_key)).alias(
                "closed"
            ),
        )
    )
    spend_aggs = {
        "closed_spend": totals.sum_amounts("closed"),
        "restated_spend": totals.subtract(
            totals.sum_amounts("IF(closed IS NULL, NULL, now.spend)"),
            totals.sum_amounts("closed"),
        ),
        "late_spend": totals.sum_amounts("IF(closed IS NULL, now.spend, NULL)"),
        "current_spend": totals.sum_amounts("now.spend"),
    }
    return spend_by_key.groupBy(
        F.col("now.account_id").alias("account_id"), report_month()
    ).agg(
        *(
            F.expr(f"coalesce({totals.to_double(sql)}, 0) AS {name}")
            for name, sql in spend_aggs.items()
        ),
        F.expr("count_if(now.spend != closed) AS restated_keys"),
    )


def conversion_lag_curve(
    spark: SparkSession, data_dir: str, settle_days: int = 7
) -> DataFrame:
    """Measure metric completeness from 1 to ``settle_days`` days after the report date.

    Early fetches are compared with the final fetch for the same ad and day. The age at which a metric
    is complete determines the lookback window each sync needs.
    """
    versions = get_metric_versions(
        Tables(spark, data_dir).log(AD_REPORT), _LAGGING_METRICS
    ).select(
        *REPORT_KEY,
        F.struct(*LOG_ORDER).alias("order"),
        F.datediff("fetched_at", "start_time").alias("age"),
        F.array(*(name.lower() for name in _LAGGING_METRICS)).alias("values"),
    )
    ages = range(1, settle_days + 1)
    values_by_age = (
        F.max_by("values", F.when(F.col("age") == age, F.col("order"))) for age in ages
    )
    zipped_metrics = F.arrays_zip(F.lit(list(_LAGGING_METRICS)), "early", "final")
    return (
        versions.groupBy(*REPORT_KEY)
        .agg(
            F.max("age").alias("final_age"),
            F.max_by("values", "order").alias("final"),
            F.array(*values_by_age).alias("by_age"),
        )
        .filter(F.col("final_age") > settle_days)
        .select("final", F.posexplode("by_age").alias("index", "early"))
        .selectExpr("index + 1 AS age_days", "early", "final")
        .select(
            "age_days",
            F.inline(zipped_metrics).alias("field_type", "early_total", "final_total"),
        )
        .groupBy("age_days", "field_type")
        .agg(
            F.count("*").alias("key_count"),
            *totals.exact_sums("early_total", "final_total"),
        )
        .withColumn("completeness", ratio("early_total", "final_total"))
    )

"""Daily report transformations: latest rows, wide and long metric formats, and extracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreport.functions import totals
from adreport.functions.metrics import metric, metric_or_zero, filter_metrics
from adreport.functions.sql_text import first_matching_name, sql_literals
from adreport.operators.keys import LOG_ORDER, has_key, join_on, latest_by_key
from adreport.operators.runs import DateWindow
from adreport.streams import AD_REPORT, METRICS, REPORT_KEY


def report_day() -> Column:
    return F.to_date("start_time").alias("day")


def report_month() -> Column:
    return F.trunc("start_time", "month").alias("month")


def is_one_day() -> Column:
    """Check whether a row covers exactly one UTC day, matching the requested granularity."""
    return F.expr(
        "start_time = date_trunc('day', start_time) AND end_time = start_time + INTERVAL 24 HOURS"
    )


def drop_null_keys(log: DataFrame) -> DataFrame:
    """Drop report log rows with a null in any key column."""
    return log.filter(has_key(AD_REPORT))


def get_metric_versions(log: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Return all report log rows with non-null keys, with the given metrics as columns (0 if missing)."""
    return drop_null_keys(log).select(
        *REPORT_KEY, "account_id", *LOG_ORDER, *map(metric_or_zero, metric_names)
    )


def get_current_metrics(log: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Return the latest ``get_metric_versions`` row for each key, with its ``day`` and ``month``.

    Metrics are extracted first so that only a few numeric columns are shuffled, not the stats array.
    """
    latest_df = latest_by_key(
        get_metric_versions(log, metric_names), REPORT_KEY, LOG_ORDER
    )
    return latest_df.select("*", report_day(), report_month())


def compute_exact_campaign_totals(
    log: DataFrame, metric_names: Sequence[str], *periods: str
) -> DataFrame:
    """Compute exact campaign report totals by ``campaign_id`` and, optionally, ``day`` or ``month``."""
    latest_df = get_current_metrics(log, metric_names).withColumnRenamed(
        "entity_id", "campaign_id"
    )
    return latest_df.groupBy("campaign_id", *periods).agg(
        *totals.subtotals(*map(str.lower, metric_names))
    )


def compute_campaign_totals(
    log: DataFrame, metric_names: Sequence[str], *periods: str
) -> DataFrame:
    """Return the totals from ``compute_exact_campaign_totals`` as doubles."""
    total_cols = totals.totals_as_doubles(*map(str.lower, metric_names))
    return compute_exact_campaign_totals(log, metric_names, *periods).select(
        "campaign_id", *periods, *total_cols
    )


def stats_to_columns(df: DataFrame, metric_names: Sequence[str] = METRICS) -> DataFrame:
    """Replace ``stats`` with one column per metric. Unlike a pivot, this needs no shuffle."""
    return df.select("*", *map(metric, metric_names)).drop("stats")


def explode_stats(df: DataFrame) -> DataFrame:
    """Return one row per stats entry, with ``entry_no``, ``field_type``, ``field_value`` and ``rule``.

    ``rule`` is null for a known metric's first entry; otherwise it is null_type, unknown_type or repeated_type.
    """
    rule_sql = first_matching_name(
        {
            "null_type": "entry.field_type IS NULL",
            "unknown_type": f"entry.field_type NOT IN ({sql_literals(METRICS)})",
            "repeated_type": "array_position(_types, entry.field_type) <= entry_no",
        }
    )
    other_cols = [column for column in df.columns if column != "stats"]
    return (
        df.withColumn("_types", F.col("stats.field_type"))
        .select(*other_cols, "_types", F.posexplode("stats").alias("entry_no", "entry"))
        .selectExpr(*other_cols, "entry_no", "entry.*", f"{rule_sql} AS rule")
    )


def extract_report(
    log: DataFrame,
    parents: DataFrame,
    window: DateWindow,
    entity_type: str,
    metric_names: Sequence[str],
) -> DataFrame:
    """Return the latest rows for an entity type, date window and set of parents, with only the given metrics."""
    # The date filter is on a key column, so it can be pushed down to the scan. The entity type filter
    # must be applied after selecting the latest version.
    filtered_df = drop_null_keys(log).filter(window.contains("start_time"))
    filtered_df = filtered_df.withColumn(
        "stats", F.coalesce(filter_metrics(metric_names), F.array())
    )
    latest_df = latest_by_key(filtered_df, REPORT_KEY, LOG_ORDER)
    parent_ids = parents.selectExpr("id AS entity_id").distinct()
    return join_on(
        latest_df.filter(F.col("entity_type") == entity_type),
        parent_ids,
        ["entity_id"],
        "semi",
    )


def aggregate_grouping_sets(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate over several grouping sets in one pass. ``level`` identifies each row's grouping set.

    The first grouping set must include the columns of all the others.
    """
    columns = next(iter(levels.values()))

    def compute_grouping_id(group_cols: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in group_cols
        )

    level_names = (
        F.when(F.grouping_id() == compute_grouping_id(cols), name)
        for name, cols in levels.items()
    )
    grouped = df.groupingSets([list(cols) for cols in levels.values()], *columns)
    return grouped.agg(F.coalesce(*level_names).alias("level"), *aggregates)

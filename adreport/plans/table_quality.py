"""Data quality checks on loaded tables: rule violations, orphan records, date gaps and field profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adreport.folders import scratch_scope
from adreport.functions.sketches import distinct_sketch
from adreport.operators.keys import has_key, join_on, union_streams, union_all
from adreport.operators.picking import (
    ROW_ADDRESS_COLUMNS,
    with_row_address,
    filter_by_row_address,
)
from adreport.operators.reports import (
    is_one_day,
    drop_null_keys,
    report_day,
    explode_stats,
)
from adreport.operators.runs import (
    DEFAULT_WINDOW,
    DateWindow,
    build_request_mismatch_rules,
    get_run_windows,
)
from adreport.sinks.warehouse import Warehouse, replace, save_table
from adreport.sources.tables import Tables
from adreport.streams import (
    AD_ACCOUNTS,
    AD_REPORT,
    AD_SETS,
    ADS,
    CAMPAIGN_REPORT,
    CAMPAIGNS,
    ENTITY_STREAMS,
    REPORT_STREAMS,
    STRING,
    Stream,
)

# Entity hierarchy relations, as (parent stream, child stream, foreign key column in the child).
RELATIONS = {
    "account_campaign": (AD_ACCOUNTS, CAMPAIGNS, "account_id"),
    "campaign_ad_set": (CAMPAIGNS, AD_SETS, "campaign_id"),
    "ad_set_ad": (AD_SETS, ADS, "ad_set_id"),
    "campaign_report": (CAMPAIGNS, CAMPAIGN_REPORT, "entity_id"),
    "ad_report": (ADS, AD_REPORT, "entity_id"),
}


def metric_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the stats entries that reports ignore: unnamed, unknown and duplicate metrics."""
    tables = Tables(spark, data_dir)
    df = union_streams(
        REPORT_STREAMS, lambda report: tables.log(report).select("record_id", "stats")
    )
    null_stats = df.filter("stats IS NULL").selectExpr(
        "stream_name", "record_id", "-1 AS entry_no", "'null_stats' AS rule"
    )
    violations = union_all(
        [explode_stats(df).filter("rule IS NOT NULL"), null_stats]
    ).distinct()
    return save_table(violations, output_dir, "metric_violations")


def _with_scope_violations(tables: Tables, report: Stream) -> DataFrame:
    """Return the IDs of each logged report row, with a ``rules`` array of the scope rules it violates."""
    join_keys = ["run_id", "account_id", "entity_id"]
    parents = (
        tables.log(report.parent)
        .withColumnRenamed("id", "entity_id")
        .select(*join_keys)
    )
    df = join_on(tables.log(report), get_run_windows(tables.runs()), ["run_id"], "left")
    df = join_on(
        df, parents.distinct().withColumn("is_listed", F.lit(True)), join_keys, "left"
    )
    rules = {
        name: F.expr(condition)
        for name, condition in build_request_mismatch_rules(report).items()
    } | {
        "null_key": ~has_key(report),
        "unlisted_parent": F.expr("entity_id IS NOT NULL AND is_listed IS NULL"),
        "not_one_day": F.col("end_time").isNotNull() & ~is_one_day(),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return df.select("record_id", "run_id", "entity_id", violations.alias("rules"))


@scratch_scope()
def report_scope_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each logged report row against its request and return the violations.

    A row that does not span exactly one UTC day only gets a warning, as its metrics are still valid.
    Rows with errors go to ``quarantined_report_rows`` and all others to ``clean_report_rows``.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    keys = ["stream_name", "record_id"]
    severity_expr = "IF(rule = 'not_one_day', 'warning', 'error') AS severity"
    validated = union_streams(
        REPORT_STREAMS, lambda report: _with_scope_violations(tables, report)
    )
    exploded = validated.withColumn("rule", F.explode("rules"))
    exploded = exploded.selectExpr(
        *keys, "rule", severity_expr, "run_id", "entity_id"
    ).distinct()
    warehouse.write(replace("report_scope_violations", exploded))

    # Deduplicate and classify on IDs alone, so that only quarantined rows are shuffled in full.
    violations = warehouse.read("report_scope_violations")
    errors = violations.filter("severity = 'error'").groupBy(*keys)
    errors = errors.agg(F.sort_array(F.collect_list("rule")).alias("errors"))
    records = union_streams(
        REPORT_STREAMS, lambda report: with_row_address(tables.log(report))
    )
    deduped_ids = records.select(*keys, *ROW_ADDRESS_COLUMNS).dropDuplicates(keys)
    invalid_records = filter_by_row_address(
        records, join_on(deduped_ids, errors, keys, "semi")
    )
    warehouse.commit(
        replace(
            "clean_report_rows",
            filter_by_row_address(records, deduped_ids.join(errors, keys, "anti")),
        ),
        replace("quarantined_report_rows", join_on(invalid_records, errors, keys)),
    )
    return violations


def orphan_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find children whose parent is missing, and parents without children or report rows."""
    tables = Tables(spark, data_dir)
    dfs = []
    for relation, (parent, child, fk_col) in RELATIONS.items():
        label = f"'{relation}' AS relation"
        parents = tables.log(parent).filter(has_key(parent))
        dfs.append(parents.selectExpr(label, "id AS parent_id", "true AS is_parent"))
        dfs.append(
            tables.current(child).selectExpr(
                label, f"{fk_col} AS parent_id", "false AS is_parent"
            )
        )
    return (
        union_all(dfs)
        .groupBy("relation", "parent_id")
        .agg(
            F.bool_or("is_parent").alias("is_known"),
            F.count_if(~F.col("is_parent")).alias("child_rows"),
        )
        .filter("NOT is_known OR child_rows = 0")
        .selectExpr(
            "relation",
            "IF(is_known, 'no_children', 'no_parent') AS problem",
            "parent_id",
            "child_rows",
        )
    )


def report_day_gaps(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_WINDOW.start,
    end: str = DEFAULT_WINDOW.end,
) -> DataFrame:
    """Find missing date ranges between each entity's reported days."""
    tables = Tables(spark, data_dir)
    in_window = DateWindow(start, end).contains("start_time")
    report_days = union_streams(
        REPORT_STREAMS,
        lambda report: drop_null_keys(tables.log(report))
        .filter(in_window)
        .select("entity_id", report_day()),
    )
    entity_window = Window.partitionBy("stream_name", "entity_id").orderBy("day")
    return (
        report_days.distinct()
        .withColumn("day_before", F.lag("day").over(entity_window))
        .selectExpr(
            "stream_name",
            "entity_id",
            "day_before + 1 AS gap_start",
            "day - 1 AS gap_end",
            "datediff(day, day_before) - 1 AS gap_days",
        )
        .filter("gap_days > 0")
    )


def approx_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string fields of current entities to detect empty, oversized or constant values.

    ``distinct_values`` is an estimate, usually within 2%. The other statistics are exact.
    """
    tables = Tables(spark, data_dir)

    def unpivot_string_fields(stream: Stream) -> DataFrame:
        string_cols = [
            field.name for field in stream.declared if field.dataType == STRING
        ]
        unpivoted = tables.current(stream).unpivot(
            [], string_cols, "field_name", "value"
        )
        declared_fields = spark.range(1).select(
            F.explode(F.lit(string_cols)).alias("field_name")
        )
        return union_all([unpivoted.withColumn("is_row", F.lit(True)), declared_fields])

    return (
        union_streams(ENTITY_STREAMS, unpivot_string_fields)
        .groupBy("stream_name", "field_name")
        .agg(
            F.count("is_row").alias("row_count"),
            (F.count("is_row") - F.count("value")).alias("null_count"),
            F.count_if(F.trim("value") == "").alias("blank_count"),
            F.max(F.length("value")).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch("value")).alias("distinct_values"),
        )
    )

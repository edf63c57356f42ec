"""Select and compare each account's full-refresh snapshots."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adreport.operators.keys import (
    LOG_ORDER,
    RUN_ORDER,
    join_on,
    latest_by_key,
    union_all,
)
from adreport.operators.reports import report_day
from adreport.operators.runs import get_finished_runs
from adreport.streams import Stream

ACCOUNT_RUN_KEY = ("account_id", "run_id")


def get_latest_snapshots(
    logs: Iterable[DataFrame], runs: DataFrame, limit: int
) -> DataFrame:
    """Return the latest ``limit`` finished runs with data for each account; ``recency`` 1 is the most recent."""
    account_runs = union_all(log.select(*ACCOUNT_RUN_KEY) for log in logs).distinct()
    recency_window = Window.partitionBy("account_id").orderBy(*map(F.desc, RUN_ORDER))
    return (
        join_on(account_runs, get_finished_runs(runs), ["run_id"])
        .select(*ACCOUNT_RUN_KEY, F.row_number().over(recency_window).alias("recency"))
        .filter(F.col("recency") <= limit)
    )


def get_snapshot_rows(log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the latest entity log row per account and id, within each account's selected run."""
    snapshot_df = join_on(
        log.filter("id IS NOT NULL"),
        snapshots.select(*ACCOUNT_RUN_KEY),
        ACCOUNT_RUN_KEY,
        "semi",
    )
    return latest_by_key(snapshot_df, ["account_id", "id"], LOG_ORDER)


def diff_snapshots(log: DataFrame, stream: Stream, run_pairs: DataFrame) -> DataFrame:
    """Return entities added, removed or changed between each account's ``old_run_id`` and ``new_run_id``."""

    def get_latest_version(side: str) -> Column:
        sort_key = F.when(
            F.col("run_id") == F.col(f"{side}_run_id"), F.struct(*LOG_ORDER)
        )
        return F.max_by(F.struct(*stream.fields), sort_key).alias(side)

    runs = run_pairs.withColumn(
        "run_id", F.explode(F.array("old_run_id", "new_run_id"))
    )
    changed_field_exprs = (
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in sorted(stream.fields)
    )
    return (
        join_on(log.filter("id IS NOT NULL"), runs, ACCOUNT_RUN_KEY)
        .groupBy("account_id", "id", "old_run_id", "new_run_id")
        .agg(get_latest_version("old"), get_latest_version("new"))
        .filter("NOT old <=> new")
        .withColumn(
            "change",
            F.expr("IF(old IS NULL, 'added', IF(new IS NULL, 'removed', 'changed'))"),
        )
        .withColumn(
            "changed_fields",
            F.expr(
                f"IF(change = 'changed', concat_ws(',', {', '.join(changed_field_exprs)}), NULL)"
            ),
        )
        .drop("old", "new")
    )


def drop_superseded_rows(df: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Drop report rows superseded by a later refresh of the same account.

    A refresh (``account_id``, ``run_id``, ``started_at`` and a date window) overwrites every day in its
    window, so only the latest refresh covering each account and day is kept. Windows are clipped to the
    account's data range and exploded into days, which turns the range join into an equi-join.
    """
    df = df.withColumn("day", report_day())
    date_ranges = df.groupBy("account_id").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    refresh_days = (
        join_on(refreshes, date_ranges, ["account_id"])
        .filter("window_start <= last AND window_end > first")
        .selectExpr(
            "account_id",
            *RUN_ORDER,
            "explode(sequence(greatest(window_start, first), least(window_end - 1, last))) AS day",
        )
    )
    latest_refreshes = latest_by_key(
        refresh_days, ["account_id", "day"], RUN_ORDER
    ).drop("started_at")
    return join_on(df, latest_refreshes, [*ACCOUNT_RUN_KEY, "day"], "semi").drop("day")

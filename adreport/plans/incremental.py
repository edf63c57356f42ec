"""Incremental syncs using bookmarks, the high-water marks for each stream and account."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import materialize, scratch_scope
from adreport.functions.json_records import LOSSLESS_JSON
from adreport.functions.sql_text import first_matching_name
from adreport.operators.keys import (
    LOG_ORDER,
    PAGE_ORDER,
    join_on,
    latest_by_key,
    union_streams,
    union_all,
)
from adreport.operators.loading import LINEAGE_COLUMNS, Load
from adreport.operators.ordering import build_ordered_groups
from adreport.operators.pages import case_by_stream, record_column
from adreport.operators.picking import (
    ROW_ADDRESS_COLUMNS,
    with_row_address,
    filter_by_row_address,
)
from adreport.operators.requests import DEFAULT_BASE_URL, build_list_requests
from adreport.operators.runs import get_finished_runs, parse_date, explode_run_accounts
from adreport.sinks.stream_tables import append_quarantine, replace_streams
from adreport.sinks.warehouse import Warehouse, append, replace, save_table
from adreport.sources.pages import filter_by_fetch_time
from adreport.sources.tables import Tables
from adreport.streams import (
    ENTITY_STREAMS,
    STREAMS,
    TIMESTAMP,
    Stream,
    get_stream_by_name,
)

_STREAM_ACCOUNT_KEY = ["stream_name", "account_id"]


def _get_max_bookmarks(marks: DataFrame) -> DataFrame:
    return marks.groupBy(*_STREAM_ACCOUNT_KEY).agg(F.max("bookmark").alias("bookmark"))


def _load_bookmarks(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Return the latest ``updated_at`` per stream and account across the logs and saved bookmarks."""
    bookmarks = union_streams(
        ENTITY_STREAMS,
        lambda stream: tables.log(stream).selectExpr(
            "account_id", "updated_at AS bookmark"
        ),
    )
    if "bookmarks" in warehouse:
        bookmarks = bookmarks.unionByName(warehouse.read("bookmarks"))
    return _get_max_bookmarks(bookmarks)


@scratch_scope()
def incremental_entity_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit entities updated since their bookmark, oldest first, and advance the bookmark.

    The comparison is inclusive, since multiple updates may share the bookmark's timestamp.
    This sync's records are written to ``changed_<stream>``. Bookmarks are committed afterwards for
    at-least-once delivery: a failure between the commits re-emits records but never skips any.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    old_bookmarks = materialize(_load_bookmarks(tables, warehouse))
    load = Load(tables.pages(), ENTITY_STREAMS)
    record_cols = [F.col(record_column(stream)) for stream in ENTITY_STREAMS]
    valid_rows = load.rows.filter("reason IS NULL").withColumns(
        {
            name: F.coalesce(*(record[name] for record in record_cols))
            for name in ("id", "updated_at")
        }
    )
    latest = latest_by_key(valid_rows, [*_STREAM_ACCOUNT_KEY, "id"], PAGE_ORDER)
    candidates = materialize(
        join_on(
            latest,
            old_bookmarks.withColumnRenamed("bookmark", "old_bookmark"),
            _STREAM_ACCOUNT_KEY,
            "left",
        )
        .filter("coalesce(updated_at >= old_bookmark, true)")
        .drop("faults")
    )
    timestamped = candidates.filter("updated_at IS NOT NULL")
    changes = (
        build_ordered_groups(timestamped, _STREAM_ACCOUNT_KEY, ["updated_at", "id"])
        .with_row_number("seq")
        .rows
    )
    missing_timestamp = candidates.filter("updated_at IS NULL").withColumns(
        {
            "reason": F.lit("no_updated_at"),
            "sent": F.coalesce(
                "sent", *(F.to_json(record, LOSSLESS_JSON) for record in record_cols)
            ),
        }
    )

    def get_stream_changes(stream: Stream) -> DataFrame:
        stream_rows = changes.filter(F.col("stream_name") == stream.name)
        return stream_rows.select(
            *LINEAGE_COLUMNS, "old_bookmark", "seq", f"{record_column(stream)}.*"
        )

    warehouse.commit(
        *(
            replace(f"changed_{stream.name}", get_stream_changes(stream))
            for stream in ENTITY_STREAMS
        ),
        replace_streams(
            warehouse, "quarantine", load.quarantine(missing_timestamp), ENTITY_STREAMS
        ),
    )
    output_cols = ("account_id", "id", "status", "updated_at", "old_bookmark", "seq")
    emitted = union_streams(
        ENTITY_STREAMS,
        lambda stream: warehouse.read(f"changed_{stream.name}").select(*output_cols),
    )
    emitted_bookmarks = emitted.selectExpr(
        *_STREAM_ACCOUNT_KEY, "updated_at AS bookmark"
    )
    warehouse.commit(
        replace(
            "bookmarks",
            _get_max_bookmarks(old_bookmarks.unionByName(emitted_bookmarks)),
        )
    )
    new_bookmarks = warehouse.read("bookmarks").withColumnRenamed(
        "bookmark", "new_bookmark"
    )
    return join_on(emitted, new_bookmarks, _STREAM_ACCOUNT_KEY)


def _compute_bookmark_state(tables: Tables, keys: Mapping[Stream, str]) -> DataFrame:
    def select_bookmarks(stream: Stream) -> DataFrame:
        bookmark_expr = f"{keys[stream]} AS bookmark"
        return tables.log(stream).selectExpr(
            "account_id", "run_id", *LOG_ORDER, bookmark_expr
        )

    per_run = (
        union_streams(keys, select_bookmarks)
        .distinct()
        .groupBy(*_STREAM_ACCOUNT_KEY, "run_id")
        .agg(
            F.max("bookmark").alias("bookmark"),
            F.max(F.struct(*LOG_ORDER, "run_id")).alias("last"),
            F.count("*").alias("rows"),
        )
    )
    is_committed = F.col("started_at").isNotNull()
    last_committed = F.max(F.when(is_committed, F.col("last")))
    return (
        join_on(per_run, get_finished_runs(tables.runs()), ["run_id"], "left")
        .groupBy(*_STREAM_ACCOUNT_KEY)
        .agg(
            F.max(F.when(is_committed, F.col("bookmark"))).alias("bookmark"),
            last_committed.run_id.alias("last_run_id"),
            last_committed.fetched_at.alias("last_fetched_at"),
            F.sum(F.when(is_committed, F.col("rows")).otherwise(0)).alias(
                "committed_rows"
            ),
            F.sum(F.when(is_committed, 0).otherwise(F.col("rows"))).alias(
                "pending_rows"
            ),
        )
    )


def state_bookmarks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the sync state of every stream and account from the logs.

    Only finished runs advance a bookmark. Rows from other runs count as pending.
    """
    keys = _resolve_replication_keys({}, STREAMS)
    key_col = F.expr(case_by_stream(STREAMS, lambda stream: f"'{keys[stream]}'"))
    state = _compute_bookmark_state(Tables(spark, data_dir), keys).withColumn(
        "replication_key", key_col
    )
    return save_table(state, output_dir, "sync_state").drop("replication_key")


def _resolve_replication_keys(
    overrides: Mapping[str, str], streams: Sequence[Stream]
) -> dict[Stream, str]:
    keys = {stream: stream.bookmark_field for stream in streams}
    keys |= {get_stream_by_name(name, streams): key for name, key in overrides.items()}
    for stream, key in keys.items():
        timestamp_fields = [
            field.name for field in stream.declared if field.dataType == TIMESTAMP
        ]
        if key not in timestamp_fields:
            raise ValueError(
                f"{key!r} cannot be the replication key of {stream.name}; choose from {timestamp_fields}"
            )
    return keys


@scratch_scope()
def run_increment(
    pages: DataFrame,
    warehouse: Warehouse,
    replication_keys: Mapping[str, str],
    streams: Sequence[Stream] = STREAMS,
) -> None:
    """Emit records at or after their bookmark in ``sync_state``, and advance the bookmark.

    ``replication_keys`` maps stream names to timestamp fields that override the default replication key.
    Bookmarks are tracked per key, so switching to a new key resyncs the stream from the start. Records are
    appended to ``increment_<stream>`` and counted in ``increment_counts``; those with a null replication
    key are quarantined. The state is written last and published atomically with the records.
    """
    keys = _resolve_replication_keys(replication_keys, streams)
    sync_no_col = F.lit(sync_no := warehouse.progress.get("sync_no", 0) + 1)
    load = Load(pages, streams, need_stats=False)
    state_key = [*_STREAM_ACCOUNT_KEY, "replication_key"]

    def build_record_expr(build_sql: Callable[[Stream, str], str]) -> Column:
        return F.expr(
            case_by_stream(
                streams, lambda stream: build_sql(stream, record_column(stream))
            )
        )

    def build_primary_key_sql(stream: Stream, record: str) -> str:
        return f"array({', '.join(f'string({record}.{key})' for key in stream.keys)})"

    valid_rows = with_row_address(load.rows).filter("reason IS NULL")
    keyed_rows = valid_rows.withColumns(
        {
            "identity": build_record_expr(build_primary_key_sql),
            "replication_key": build_record_expr(
                lambda stream, record: f"'{keys[stream]}'"
            ),
            "replicated": build_record_expr(
                lambda stream, record: f"{record}.{keys[stream]}"
            ),
        }
    )
    old_bookmarks = keyed_rows.selectExpr(*state_key, "replicated AS bookmark").limit(0)
    if "sync_state" in warehouse:
        old_bookmarks = warehouse.read("sync_state").select(*state_key, "bookmark")
    # Classify on keys and timestamps only; full records are written directly from the parsed pages.
    versions = keyed_rows.select(
        *state_key, "identity", "replicated", *PAGE_ORDER, *ROW_ADDRESS_COLUMNS
    )
    latest = latest_by_key(
        versions, [*_STREAM_ACCOUNT_KEY, "identity"], PAGE_ORDER
    ).drop("identity", *PAGE_ORDER)
    reason_sql = first_matching_name(
        {
            "undated": "replicated IS NULL",
            "skipped": "replicated < bookmark",
            "emitted": "true",
        }
    )
    classified = materialize(
        join_on(latest, old_bookmarks, state_key, "left").withColumn(
            "reason", F.expr(reason_sql)
        )
    )

    counts = union_all([classified, old_bookmarks]).groupBy(*state_key)
    counts = materialize(
        counts.agg(
            F.max("bookmark").alias("old_bookmark"),
            F.max(F.greatest("bookmark", "replicated")).alias("new_bookmark"),
            *(
                F.expr(f"count_if(reason = '{reason}') AS {reason}_rows")
                for reason in ("emitted", "skipped", "undated")
            ),
        )
    )

    rows_to_emit = filter_by_row_address(
        valid_rows, classified.filter("reason = 'emitted'")
    )

    def get_stream_increment(stream: Stream) -> DataFrame:
        stream_rows = rows_to_emit.filter(f"stream_name = '{stream.name}'")
        return stream_rows.select(
            sync_no_col.alias("sync_no"), *LINEAGE_COLUMNS, f"{record_column(stream)}.*"
        )

    json_cols = (
        F.to_json(record, LOSSLESS_JSON)
        for record in dict.fromkeys(map(record_column, streams))
    )
    missing_timestamp = filter_by_row_address(
        valid_rows, classified.filter("reason = 'undated'")
    ).withColumns({"reason": F.lit("undated"), "sent": F.coalesce("sent", *json_cols)})
    warehouse.write(
        *(
            append(f"increment_{stream.name}", get_stream_increment(stream))
            for stream in streams
        ),
        append("increment_counts", counts.select(sync_no_col.alias("sync_no"), "*")),
        append_quarantine(warehouse, load.quarantine(missing_timestamp)),
    )
    warehouse.write(
        replace("sync_state", counts.selectExpr(*state_key, "new_bookmark AS bookmark"))
    )
    warehouse.publish(sync_no=sync_no)


def sync_from_saved_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[str] = ("2025-12-25", "2026-01-01"),
    replication_keys: Sequence[str] = ("ads=created_at",),
) -> DataFrame:
    """Process landed pages in successive incremental syncs and return each sync's record counts.

    Pages are split into batches by fetch time at the UTC dates in ``cuts``. Each sync relies only on the
    state saved by the previous one. ``replication_keys`` entries have the form ``stream=field``.
    """
    key_overrides = dict(setting.split("=", 1) for setting in replication_keys)
    pages = Tables(spark, data_dir).pages()
    output_dir = Warehouse(spark, output_dir).root.path
    for start, end in pairwise([None, *sorted(map(parse_date, cuts)), None]):
        run_increment(
            filter_by_fetch_time(pages, start, end),
            Warehouse(spark, output_dir),
            key_overrides,
        )
    return Warehouse(spark, output_dir).read("increment_counts")


def incremental_list_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_url: str = DEFAULT_BASE_URL,
    replication_key: str = "updated_at",
) -> DataFrame:
    """Build list requests that sort by the replication key, each with the bookmark to resume from.

    There is one request per configured account and entity stream. A null bookmark means that no
    finished run has read the stream, so all its records are new.
    """
    tables = Tables(spark, data_dir)
    keys = _resolve_replication_keys(
        {stream.name: replication_key for stream in ENTITY_STREAMS}, ENTITY_STREAMS
    )
    accounts = explode_run_accounts(tables.runs()).select("account_id").distinct()
    requests = build_list_requests(accounts, base_url, order_by=replication_key)
    state = _compute_bookmark_state(tables, keys).select(
        *_STREAM_ACCOUNT_KEY, "bookmark"
    )
    return save_table(
        requests.join(state, _STREAM_ACCOUNT_KEY, "left"),
        output_dir,
        "incremental_requests",
    )

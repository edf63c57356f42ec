"""Plan API requests as DataFrames, with one row per request for a fetcher to send."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from urllib.parse import quote_plus, urlencode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from adreport.functions.metrics import validate_metrics
from adreport.functions.text import form_encode
from adreport.operators.keys import LOG_ORDER, join_on, latest_by_key
from adreport.operators.ordering import build_ordered_groups
from adreport.operators.pages import case_by_stream
from adreport.streams import ENTITY_STREAMS, METRICS, STREAMS, Stream

DEFAULT_BASE_URL = "https://api.ads.example/ads/v3/ad_accounts"

# Ordered query parameters. Each value is a column, a string, or a sequence of strings for a
# repeated parameter.
Parameters = Mapping[str, Column | str | Sequence[str]]
# Selects the context a parent record passes to its child request. It must include ``entity_id``.
ContextHook = Callable[[DataFrame], Mapping[str, Column]]
# Customizes the default parameters. Column values can reference the context and the run's date window.
ParameterHook = Callable[[Parameters], Parameters]


def build_endpoint_url(
    base_url: str = DEFAULT_BASE_URL, streams: Sequence[Stream] = STREAMS
) -> Column:
    """Build the endpoint URL from each row's ``account_id`` and ``stream_name``."""
    path = F.expr(case_by_stream(streams, lambda stream: f"'{stream.path}'"))
    return F.concat(F.lit(base_url.rstrip("/") + "/"), "account_id", path)


def token_parameter(streams: Sequence[Stream] = STREAMS) -> Column:
    """Return the name of the pagination token parameter for each row's ``stream_name``."""
    return F.expr(case_by_stream(streams, lambda stream: f"'{stream.token_parameter}'"))


def build_list_requests(
    accounts: DataFrame,
    base_url: str = DEFAULT_BASE_URL,
    streams: Sequence[Stream] = ENTITY_STREAMS,
    order_by: str | None = None,
) -> DataFrame:
    """Build the first-page request for each account and entity stream, adding ``stream_name`` and ``url``.

    If ``order_by`` is set, results are requested in ascending order of that field so that an
    incremental read can save its bookmark after any page.
    """
    sort_parameters = {"sort": "asc", "order_by": order_by} if order_by else {}

    def build_query_literal(stream: Stream) -> str:
        query_string = urlencode(sort_parameters | dict(stream.parameters))
        return f"'?{query_string}'" if query_string else "''"

    stream_names = F.lit([stream.name for stream in streams])
    return accounts.withColumn("stream_name", F.explode(stream_names)).withColumn(
        "url",
        F.concat(
            build_endpoint_url(base_url, streams),
            F.expr(case_by_stream(streams, build_query_literal)),
        ),
    )


def get_distinct_parents(
    records: DataFrame, order_cols: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the latest record per run, account and id. Records without an id have no children and are dropped."""
    return latest_by_key(
        records.filter("id != ''"), ["run_id", "account_id", "id"], order_cols
    )


def pass_id(parents: DataFrame) -> Mapping[str, Column]:
    return {"entity_id": parents["id"]}


def keep_parameters(parameters: Parameters) -> Parameters:
    return parameters


def _build_query_string(requests: DataFrame, parameters: Parameters) -> Column:
    pairs = []
    for name, value in parameters.items():
        if not isinstance(value, Column):
            pairs.append(F.lit(urlencode({name: value}, doseq=True) or None))
            continue
        string_value = F.col(name).cast("string")
        if requests.schema[name].dataType == DateType():
            string_value = F.concat(string_value, F.lit("T00:00:00Z"))
        pairs.append(F.concat(F.lit(f"{quote_plus(name)}="), form_encode(string_value)))
    return F.concat_ws("&", *pairs)


def build_report_requests(
    parents: DataFrame,
    windows: DataFrame,
    entity_type: str,
    metrics: Sequence[str] = METRICS,
    context_hook: ContextHook = pass_id,
    parameter_hook: ParameterHook = keep_parameters,
) -> DataFrame:
    """Build one daily report request for each parent whose run has a date window.

    Each row contains the run, account, context, all column-valued parameters and the
    ``query_string``. Dates are formatted as midnight UTC, and null values are omitted.
    """
    # Report request parameters, in the order they are sent to the API.
    parameters = parameter_hook(
        {
            "entity_ids_type": entity_type,
            "entity_type": entity_type,
            "report_start": F.col("window_start"),
            "report_end": F.col("window_end"),
            "granularity": "DAY",
            "entity_ids": F.col("entity_id"),
            "fields": validate_metrics(metrics),
        }
    )
    context_cols = [value.alias(name) for name, value in context_hook(parents).items()]
    requests = join_on(
        parents.select("run_id", "account_id", *context_cols), windows, ["run_id"]
    )
    requests = requests.withColumns(
        {name: value for name, value in parameters.items() if isinstance(value, Column)}
    )
    return requests.withColumn(
        "query_string", _build_query_string(requests, parameters)
    )


def batch_ids(
    parents: DataFrame, group_cols: Sequence[str], batch_size: int = 1
) -> DataFrame:
    """Split each group's sorted distinct ids into batches so that one request can fetch several ids.

    Batching is deterministic for a given set of ids, so a restarted run produces the same batches.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, got {batch_size}")
    return (
        build_ordered_groups(
            parents.select(*group_cols, "id").distinct(), group_cols, ["id"]
        )
        .with_row_number("number")
        .rows.groupBy(
            *group_cols, F.expr(f"(number - 1) DIV {batch_size:d}").alias("batch_no")
        )
        .agg(
            F.count("*").cast("int").alias("id_count"),
            F.array_join(F.sort_array(F.collect_list("id")), ",").alias("entity_ids"),
        )
    )

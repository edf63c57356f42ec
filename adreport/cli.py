"""Run the library's jobs from a shell or with spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from adreport import __version__
from adreport.declarations import read_declarations
from adreport.jobs import BATCH_JOBS, STREAMING_JOBS, StreamingJob
from adreport.operators.catalog import Catalog, discover
from adreport.operators.stream_maps import read_stream_maps
from adreport.plans.exports import export_json_lines, export_packed
from adreport.plans.fetch import fetch_api_pages
from adreport.plans.resume import load_pending_batches
from adreport.plans.settings import SyncSettings
from adreport.plans.sync import run_sync, sync_summary
from adreport.plans.upkeep import compact_warehouse
from adreport.session import build_session
from adreport.sinks.warehouse import Warehouse
from adreport.sources.api import LiveApi
from adreport.sources.tables import Tables
from adreport.streaming.runner import read_file_stream
from adreport.streams import STREAMS
from adreport.workers.api_client import ApiSettings

_CREDENTIAL_KEYS = ("client_id", "client_secret", "refresh_token")


def _add_command(
    subparsers, name: str, doc_source: Callable, handler: Callable
) -> argparse.ArgumentParser:
    doc = inspect.getdoc(doc_source)
    command = subparsers.add_parser(
        name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
    )
    command.add_argument(
        "--result-dir",
        help="save the result here as Parquet instead of printing its start",
    )
    command.set_defaults(run=handler)
    return command


def _add_job_command(subparsers, job: Callable[..., DataFrame]) -> None:
    """Add a subcommand that exposes each job parameter after the SparkSession as a CLI option."""
    command = _add_command(subparsers, job.__name__, job, job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty or parameter.name == "output_dir":
            command.add_argument(option, required=True)
        else:
            type_kwargs = {tuple: {"nargs": "+"}, int: {"type": int}}.get(
                type(default), {}
            )
            command.add_argument(
                option, default=default, help="default: %(default)s", **type_kwargs
            )


def _settings(
    streams: str | None, catalog: str | None, stream_maps: str | None, **kwargs
) -> SyncSettings:
    known = read_declarations(streams) if streams else STREAMS
    return SyncSettings(
        catalog=(
            Catalog.from_file(catalog, known)
            if catalog
            else Catalog.of(*known, known=known)
        ),
        stream_maps=read_stream_maps(stream_maps, known) if stream_maps else (),
        **kwargs,
    )


def _sync(spark: SparkSession, data_dir: str, output_dir: str, **files) -> DataFrame:
    tables = Tables(spark, data_dir)
    pages_dir, page_format = tables.page_files()
    settings = _settings(**files, runs=tables.runs(), page_format=page_format)
    return sync_summary(
        run_sync(spark, pages_dir, output_dir, settings), settings.catalog.known
    )


def _export(
    spark: SparkSession, sink: Callable, data_dir: str, output_dir: str, **files
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    sink(Tables(spark, data_dir).pages(), warehouse, _settings(**files))
    row_counts = [(table, warehouse.read(table).count()) for table in warehouse.tables]
    return spark.createDataFrame(row_counts, "table string, row_count long")


def _fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    streams: str | None,
    **connection,
) -> DataFrame:
    api = None
    if connection["base_url"] or connection["token_url"]:
        credentials = {
            name: os.environ.get(f"ADREPORT_{name.upper()}")
            for name in _CREDENTIAL_KEYS
        }
        if not all((connection | credentials).values()):
            env_vars = ", ".join(
                f"ADREPORT_{name.upper()}" for name in _CREDENTIAL_KEYS
            )
            raise SystemExit(
                f"give both --base-url and --token-url, and set {env_vars}"
            )
        api = LiveApi(ApiSettings(**connection, **credentials))
    known = read_declarations(streams) if streams else STREAMS
    return (
        fetch_api_pages(spark, data_dir, api, output_dir, known)
        .groupBy("stream_name")
        .count()
    )


def _stream(
    spark: SparkSession,
    job: StreamingJob,
    inbox_dir: str,
    output_dir: str,
    file_format: str,
    interval: str | None,
    data_dir: str | None = None,
) -> DataFrame:
    stream_df = read_file_stream(spark, inbox_dir, job.schema, file_format)
    entity_dfs = [Tables(spark, data_dir).current(stream) for stream in job.entities]
    job.start(stream_df, *entity_dfs, output_dir, interval).awaitTermination()
    return job.result(Warehouse(spark, output_dir))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adreport", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    subparsers.add_parser(
        "discover", help="Print a catalog of all streams and fields."
    ).set_defaults(run=None)

    fetch_command = _add_command(subparsers, "fetch", fetch_api_pages, _fetch)
    for option in ("--base-url", "--token-url"):
        fetch_command.add_argument(option)
    fetch_command.add_argument(
        "--connections", type=int, default=ApiSettings.connections
    )

    load_commands = [_add_command(subparsers, "sync", run_sync, _sync)]
    for sink in (export_json_lines, export_packed):
        load_commands.append(_add_command(subparsers, sink.__name__, sink, _export))
        load_commands[-1].set_defaults(sink=sink)
    for command in (fetch_command, *load_commands):
        for option in ("--data-dir", "--output-dir"):
            command.add_argument(option, required=True)
        command.add_argument("--streams", help="a JSON file that declares more streams")
    for command in load_commands:
        command.add_argument(
            "--catalog", help="a JSON file that selects streams and fields"
        )
        command.add_argument("--stream-maps", help="a JSON file of stream maps")

    for job in (load_pending_batches, compact_warehouse, *BATCH_JOBS.values()):
        _add_job_command(subparsers, job)

    for name, job in STREAMING_JOBS.items():
        stream_command = _add_command(subparsers, f"stream_{name}", job.start, _stream)
        stream_command.set_defaults(job=job)
        for option in (
            "--inbox-dir",
            "--output-dir",
            *(["--data-dir"] if job.entities else []),
        ):
            stream_command.add_argument(option, required=True)
        stream_command.add_argument(
            "--file-format", choices=("json", "parquet"), default="json"
        )
        stream_command.add_argument(
            "--interval", help="such as '5 minutes'; without it, stop once caught up"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("adreport").setLevel(logging.INFO)
    handler = options.pop("run")
    result_dir = options.pop("result_dir", None)
    if handler is None:
        print(json.dumps(discover(), indent=2))
    elif result_dir:
        handler(build_session(), **options).write.parquet(result_dir)
    else:
        handler(build_session(), **options).show()

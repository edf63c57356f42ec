import json

import pytest

from adreport.cli import main
from adreport.operators.loading import LINEAGE_COLUMNS
from adreport.sinks.warehouse import Warehouse
from tests.support.tables import (
    make_log_row,
    page,
    run,
    collect_tuples,
    write_rows,
    write_tables,
)


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {"full_sync", "stream_budget_alerts", "fetch"} <= set(
        capsys.readouterr().out.split()
    )


def test_sync_accepts_subset_of_discovered_catalog(spark, tmp_path, output_dir, capsys):
    main(["discover"])
    catalog_path = tmp_path / "catalog.json"
    catalog_path.write_text(
        json.dumps({"ads": json.loads(capsys.readouterr().out)["ads"][:2]})
    )
    input_dir = write_tables(
        tmp_path, sync_runs=[run()], landed_pages=[page("ads", {"ads": {"id": "d1"}})]
    )
    main(
        [
            "sync",
            "--data-dir",
            input_dir,
            "--output-dir",
            output_dir,
            "--catalog",
            str(catalog_path),
        ]
    )
    assert "row_count" in capsys.readouterr().out
    assert Warehouse(spark, output_dir).read("ads").columns == [
        *LINEAGE_COLUMNS,
        "id",
        "name",
        "bucket",
    ]


def test_job_parameters_are_exposed_as_cli_options(spark, tmp_path, output_dir):
    input_dir = write_tables(
        tmp_path, ad_records=[make_log_row(id=ad_id) for ad_id in "cab"]
    )
    dir_args = [
        "--data-dir",
        input_dir,
        "--output-dir",
        output_dir,
        "--result-dir",
        str(tmp_path / "result"),
    ]
    main(["batched_report_requests", *dir_args, "--batch-size", "2"])
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "result")), "entity_ids"
    ) == [("a,b",), ("c",)]


@pytest.mark.usefixtures("spark")
def test_streaming_job_stops_after_processing_available_data(
    tmp_path, output_dir, capsys
):
    write_rows(
        tmp_path / "inbox" / "a.parquet", "landed_pages", [page("ad_sets", None)]
    )
    dir_args = ["--inbox-dir", str(tmp_path / "inbox"), "--output-dir", output_dir]
    main(["stream_landing_health", *dir_args, "--file-format", "parquet"])
    assert "ad_sets" in capsys.readouterr().out

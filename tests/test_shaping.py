import json
from decimal import Context
from pathlib import Path

import pytest

from adreport.operators.requests import batch_ids, build_report_requests
from adreport.operators.runs import get_run_windows
from adreport.operators.shaping import flatten, normalize_names
from adreport.operators.stream_maps import StreamMap
from adreport.plans import entities, mapping, reports, requests, table_quality
from adreport.sinks.warehouse import Warehouse
from adreport.sources.tables import Tables
from adreport.streams import AD_ACCOUNTS, ADS, CAMPAIGN_REPORT
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    make_log_row,
    query,
    collect_rows,
    run,
    collect_tuples,
    write_tables,
)


def test_normalizes_nested_names_and_preserves_values(spark):
    struct_expr = "struct(2 AS `3rdParty`, map('K', struct(3 AS aB)) AS M)"
    (row,) = collect_rows(
        normalize_names(
            spark.sql(f"SELECT 1 AS `cost.Center`, array({struct_expr}) AS myList")
        )
    )
    assert row == {
        "cost_center": 1,
        "my_list": [{"_3rd_party": 2, "m": [("K", {"a_b": 3})]}],
    }


@pytest.mark.parametrize(
    ("reshape", "columns"),
    [
        (normalize_names, "1 AS updatedAt, 2 AS updated_at"),
        (normalize_names, "array(struct(1 AS `a-b`, 2 AS aB)) AS items"),
        (flatten, "struct(1 AS b) AS a, 2 AS a__b"),
    ],
)
def test_name_collisions_are_rejected(spark, reshape, columns):
    with pytest.raises(ValueError, match="same name"):
        reshape(spark.sql(f"SELECT {columns}"))


def iter_leaves(value, path="$"):
    if isinstance(value, dict):
        for name, member in value.items():
            yield from iter_leaves(member, f"{path}.{name}")
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_leaves(item, f"{path}[{index}]")
    else:
        json_kind = brute_force.kind(value)
        if json_kind == "number":
            value = f"{value.normalize(Context(prec=100)):f}"
        elif json_kind == "boolean":
            value = json.dumps(value)
        yield {"path": path, "json_kind": json_kind, "leaf_value": value}


def test_geo_targets_are_flattened_recursively(spark, data_dir):
    expected = [
        leaf | {"ad_set_id": row["id"]}
        for row in query(data_dir, "SELECT id, targets.geo_targets FROM ad_sets")
        if isinstance(targets := brute_force.parse(row["geo_targets"]), dict)
        for leaf in iter_leaves(targets)
    ]
    assert_same_rows(entities.geo_target_values(spark, data_dir), expected)


@pytest.mark.parametrize(
    "stream_map",
    [
        {"source": "accounts"},
        {"source": "ad_accounts", "drop": ["id"]},
        {"source": "ad_accounts", "columns": {"name": "name"}, "drop_others": True},
        {"source": "ad_accounts", "drop": ["colour"]},
        {"source": "ad_accounts", "columns": {"floor": "billing_address.floor"}},
        {"source": "ad_accounts", "where": "colour = 'red'"},
        {"source": "ad_accounts", "where": "status = = 1"},
        {"source": "ad_accounts", "filter": "true"},
    ],
)
def test_invalid_stream_map_is_rejected_before_any_write(
    spark, odd_dir, tmp_path, output_dir, stream_map
):
    (tmp_path / "maps.json").write_text(json.dumps([stream_map]))
    with pytest.raises(ValueError):
        mapping.stream_map_mask_accounts(
            spark, odd_dir, output_dir, tmp_path / "maps.json"
        )
    assert not Path(output_dir).exists()


def test_stream_map_expressions_use_original_column_values(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, account_records=[make_log_row(id="a", name="n", status="s")]
    )
    log = Tables(spark, input_dir).log(AD_ACCOUNTS)
    swapped_columns = {"name": "status", "status": "name"}
    stream_map = StreamMap(
        "ad_accounts", where="name = 'n'", columns=swapped_columns, drop=["tax_id"]
    )
    assert collect_tuples(stream_map.apply(log), "name", "status") == [("s", "n")]
    assert set(log.columns) - set(stream_map.apply(log).columns) == {"tax_id"}


def test_masked_fields_are_not_written_to_output_files(spark, odd_dir, output_dir):
    mapping.stream_map_mask_accounts(spark, odd_dir, output_dir)
    output_df = spark.read.parquet(*Warehouse(spark, output_dir).folders("ad_accounts"))
    assert not {"tax_id", "billing_address"} & set(output_df.columns)


def test_default_hook_keeps_all_records(spark, odd_dir):
    warehouse = mapping.write_with_parent_hook(
        Tables(spark, odd_dir), None, CAMPAIGN_REPORT
    )
    assert_same_rows(
        warehouse.read("kept_campaigns").drop("bucket"),
        query(odd_dir, "FROM campaigns"),
    )
    expected = query(
        odd_dir,
        "SELECT record_id FROM campaign_days SEMI JOIN campaigns ON id = entity_id",
    )
    assert_same_rows(
        warehouse.read("kept_campaign_daily_report").select("record_id"), expected
    )


def test_parameter_hook_can_change_add_and_remove_parameters(spark, tmp_path):
    tables = Tables(
        spark,
        write_tables(
            tmp_path, sync_runs=[run()], ad_records=[make_log_row(id="d 1*~")]
        ),
    )

    def hook(parameters):
        return {
            "entity_ids": parameters["entity_ids"],
            "fields": ["SPEND", "REACH"],
            "note": "a&b",
        }

    report_requests = build_report_requests(
        tables.log(ADS), get_run_windows(tables.runs()), "AD", parameter_hook=hook
    )
    assert collect_tuples(report_requests, "query_string") == [
        ("entity_ids=d+1%2A~&fields=SPEND&fields=REACH&note=a%26b",)
    ]


def test_batch_size_defaults_to_one_and_rejects_zero(spark):
    parents = spark.sql("SELECT 1 AS run_id, explode(array('b', 'a', 'b')) AS id")
    assert collect_tuples(batch_ids(parents, ["run_id"]), "batch_no", "entity_ids") == [
        (0, "a"),
        (1, "b"),
    ]
    with pytest.raises(ValueError):
        batch_ids(parents, ["run_id"], 0)


@pytest.mark.parametrize(
    "setting",
    [
        {"start": "2025-1-1"},
        {"end": "2025-02-30"},
        {"end": "20251231"},
        {"metrics": ["clicks"]},
        {"entity_type": "ad"},
    ],
)
def test_report_extract_rejects_invalid_settings(spark, odd_dir, setting):
    with pytest.raises(ValueError):
        reports.scoped_report_extract(spark, odd_dir, **setting)


def test_request_planning_failures_are_reported(spark, tmp_path, output_dir):
    runs = [run(1), run(2, ad_account_ids=" ,", end_date="soon")]
    ads = [make_log_row(id="d1", run_id=run_id) for run_id in (1, 2, 3)]
    input_dir = write_tables(tmp_path, sync_runs=runs, ad_records=ads)
    requests.list_request_manifest(spark, input_dir, output_dir)
    requests.report_request_manifest(spark, input_dir, output_dir)
    read = Warehouse(spark, output_dir).read
    assert collect_tuples(read("list_request_errors"), "run_id", "problem") == [
        (2, "no_accounts")
    ]
    assert collect_tuples(read("unplanned_parents"), "run_id") == [(2,), (3,)]


def test_scope_errors_are_quarantined_and_all_other_rows_kept(
    spark, odd_dir, output_dir
):
    key_columns = ("stream_name", "record_id")
    violations = table_quality.report_scope_violations(spark, odd_dir, output_dir)
    error_keys = set(
        collect_tuples(violations.filter("severity = 'error'"), *key_columns)
    )
    all_keys = {
        (row["stream_name"], row["record_id"])
        for row in query(odd_dir, "FROM report_log")
    }
    read = Warehouse(spark, output_dir).read
    assert collect_tuples(read("quarantined_report_rows"), *key_columns) == sorted(
        error_keys
    )
    assert collect_tuples(read("clean_report_rows"), *key_columns) == sorted(
        all_keys - error_keys
    )

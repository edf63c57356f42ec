"""Test that valid JSON with extreme numbers or unusual keys is fully parsed. All pages are synthetic."""

import json

import pytest

from adreport.plans import entities, exports, page_quality, paging, sync
from tests.support import brute_force
from tests.support.tables import make_log_row, page, collect_tuples, write_tables

MARKER = "\ufdd0"
RECORDS_WITH_MARKER = [
    {"id": "c", "name": f"x{MARKER}"},
    {f"{MARKER}number": "5"},
    {
        f"{MARKER}number": f"5{MARKER}",
        MARKER * 2: {MARKER: f'"{MARKER}":'},
        "id": MARKER,
    },
    {"name": f'{{"{MARKER}number":"5"}}'},
]


def test_decimal_underflow_rounds_to_zero_without_rejecting_page(spark, tmp_path):
    numbers = [
        "5",
        "1e-1000002",
        "-7E-99999999999999999999999",
        "0." + "0" * 1200 + "1",
        "1" * 1200,
    ]
    stats = ",".join(f'{{"field_value": {number}}}' for number in numbers)
    input_dir = write_tables(
        tmp_path,
        landed_pages=[page("ads_daily_report", f'{{"rows": {{"stats": [{stats}]}}}}')],
    )
    values = collect_tuples(
        page_quality.exact_metric_values(spark, input_dir),
        "entry_no",
        "field_value",
        "value_state",
    )
    assert [row[1:] for row in values] == [
        (5, "exact"),
        *[(0, "rounded")] * 3,
        (None, "overflow"),
    ]


def test_pagination_check_accepts_long_numbers_and_expands_exponent_tokens(
    spark, tmp_path
):
    first_page = page(
        "ads", f'{{"ads": [{{"id": "d1", "n": {"1" * 1200}}}], "next_page": 1e1005}}'
    )
    pages = [first_page, page("ads", {"ads": []}, request_token=str(10**1005))]
    assert paging.broken_page_chains(
        spark, write_tables(tmp_path, landed_pages=pages)
    ).isEmpty()


def test_geo_target_values_expand_exponents_and_preserve_keys(spark, tmp_path):
    targets = {"geo_targets": f'{{"a": 1e1005, "b": -25E-1500, "{MARKER}number": "x"}}'}
    input_dir = write_tables(
        tmp_path, ad_set_records=[make_log_row(id="s1", targets=targets)]
    )
    assert collect_tuples(
        entities.geo_target_values(spark, input_dir), "path", "json_kind", "leaf_value"
    ) == [
        ("$.a", "number", str(10**1005)),
        ("$.b", "number", f"-0.{'0' * 1498}25"),
        (f"$.{MARKER}number", "string", "x"),
    ]


@pytest.mark.parametrize("escaped", [False, True])
def test_input_containing_marker_is_not_parsed_as_boxed_number(
    spark, tmp_path, escaped
):
    ad_sets = [
        {"id": str(index), "targets": {"geo_targets": record}}
        for index, record in enumerate(RECORDS_WITH_MARKER)
    ]
    bodies = {"campaigns": RECORDS_WITH_MARKER, "ad_sets": ad_sets}
    pages = [
        page(name, json.dumps({name: records}, ensure_ascii=escaped))
        for name, records in bodies.items()
    ]
    input_dir = write_tables(tmp_path, landed_pages=pages)
    columns = ("page_id", "position", "json_kind", "member_count", "element_json")
    elements = [
        (*row[2:4], json.loads(row[4]))
        for row in collect_tuples(
            exports.extract_page_records(spark, input_dir), *columns
        )
    ]
    assert elements == [
        ("object", len(record), record) for record in RECORDS_WITH_MARKER + ad_sets
    ]
    synced_rows = collect_tuples(
        sync.sync_ad_sets(spark, input_dir), "id", "targets.geo_targets"
    )
    assert [brute_force.parse(text) for _, text in synced_rows] == RECORDS_WITH_MARKER

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.types import ArrayType, StructType

from adreport.functions.names import column_name
from adreport.plans import page_quality
from adreport.sinks.warehouse import Warehouse
from adreport.streams import AMOUNT, REPORT_STREAMS, STREAMS, STRING
from tests.support import brute_force
from tests.support.tables import assert_same_rows, page, collect_tuples, write_tables


def value_state(entry):
    if "field_value" not in entry:
        return "absent"
    raw_value = entry["field_value"]
    typed_value = brute_force.cast_value(entry["field_value"], AMOUNT)
    if typed_value is None:
        return {"null": "json_null", "number": "overflow"}.get(
            brute_force.kind(raw_value), "not_number"
        )
    return "exact" if typed_value == raw_value else "rounded"


def test_all_metric_values_are_extracted_and_classified(spark, data_dir):
    expected = [
        {
            **record.columns("page_id", "position"),
            "entry_no": entry_no,
            "field_type": brute_force.cast_value(entry.get("field_type"), STRING),
            "field_value": brute_force.cast_value(entry.get("field_value"), AMOUNT),
            "value_state": value_state(entry),
        }
        for record in brute_force.records(data_dir, *REPORT_STREAMS)
        if record.fields["stats"]
        for entry_no, entry in enumerate(record.sent["stats"])
        if isinstance(entry, dict)
    ]
    assert_same_rows(page_quality.exact_metric_values(spark, data_dir), expected)


def test_numeric_literals_are_parsed_directly_as_decimals(spark, tmp_path):
    cases = {
        "12345678901234567890.123": ("12345678901234567890.123", "exact"),
        "1.2345678901234567891e2": ("123.45678901234567891", "exact"),
        "1.50000000000000000000000000000000000000000000": ("1.5", "exact"),
        "0.000000000000000000499999999999999999999999999": ("0", "rounded"),
        "-1.0000000000000000005": ("-1.000000000000000001", "rounded"),
        "0e999999999999": ("0", "exact"),
        "1e-5000": ("0", "rounded"),
        "99999999999999999999.9999999999999999995": (None, "overflow"),
        "1e999999999999": (None, "overflow"),
        '"1.5"': (None, "not_number"),
        "[1e5]": (None, "not_number"),
    }
    entries = ",".join(f'{{"field_value": {literal}}}' for literal in cases)
    body = f'{{"rows": {{"stats": [{entries}]}}}}'
    input_dir = write_tables(tmp_path, landed_pages=[page("ads_daily_report", body)])
    values_df = page_quality.exact_metric_values(spark, input_dir)
    assert collect_tuples(values_df, "entry_no", "field_value", "value_state") == [
        (entry_no, value and Decimal(value), state)
        for entry_no, (value, state) in enumerate(cases.values())
    ]


def test_detects_nested_violations_and_separates_valid_from_invalid_elements(
    spark, data_dir, output_dir
):
    elements = [
        (api_page, *item)
        for api_page in brute_force.pages(data_dir)
        for item in enumerate(api_page.elements)
    ]
    expected = [
        api_page.columns("page_id", "stream_name")
        | {"position": position, "path": path, "rule": rule}
        for api_page, position, element in elements
        for path, rule in brute_force.find_schema_violations(
            element, api_page.stream.declared
        )
    ]
    assert len({row["rule"] for row in expected}) == 6
    assert_same_rows(
        page_quality.record_violations(spark, data_dir, output_dir), expected
    )

    read = Warehouse(spark, output_dir).read
    invalid_keys = {(row["page_id"], row["position"]) for row in expected}
    invalid_rows = collect_tuples(
        read("offending_elements"), "page_id", "position", "sent"
    )
    originals = {
        (api_page.page_id, position): element
        for api_page, position, element in elements
    }
    assert [row[:2] for row in invalid_rows] == sorted(invalid_keys)
    assert all(
        brute_force.parse(text) == originals[page_id, position]
        for page_id, position, text in invalid_rows
    )
    assert sum(read(f"clean_{stream.name}").count() for stream in STREAMS) == len(
        elements
    ) - len(invalid_keys)


def find_undeclared_fields(value, data_type, path=""):
    if isinstance(data_type, StructType) and isinstance(value, dict):
        for name, field_value in value.items():
            field_path = f"{path}.{name}" if path else name
            if name in data_type.names:
                yield from find_undeclared_fields(
                    field_value, data_type[name].dataType, field_path
                )
            else:
                yield field_path, field_value
    elif isinstance(data_type, ArrayType) and isinstance(value, list):
        for item in value:
            yield from find_undeclared_fields(item, data_type.elementType, f"{path}[]")


def test_schema_drift_detects_undeclared_record_and_page_fields(spark, data_dir):
    matches = []
    for p in filter(lambda p: p.is_usable, brute_force.pages(data_dir)):
        for record in p.records:
            matches += [
                (p, "record", *field)
                for field in find_undeclared_fields(record.sent, p.stream.declared)
            ]
        if p.stream.container:
            known_fields = (p.stream.container, "next_page")
            matches += [
                (p, "page", *field)
                for field in p.root.items()
                if field[0] not in known_fields
            ]
    groups = brute_force.group_by(
        matches, lambda match: (match[0].stream_name, match[1], match[2])
    )
    expected = [
        {
            **dict(zip(("stream_name", "level", "path"), key)),
            "occurrences": len(group),
            "page_count": len({match[0].page_id for match in group}),
            "json_kinds": ",".join(
                sorted({brute_force.kind(match[3]) for match in group})
            ),
            "first_seen": min(match[0].fetched_at for match in group),
            "last_seen": max(match[0].fetched_at for match in group),
        }
        for key, group in groups.items()
    ]
    assert_same_rows(page_quality.schema_drift(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("source", "column"),
    [
        ("updatedAt", "updated_at"),
        ("reviewURLPath", "review_urlpath"),
        ("3rdPartyRef", "_3rd_party_ref"),
        ("_labels", "__labels"),
        ("Größe", "gr__e"),
        ("a🎧B", "a_b"),
        ("", "_"),
    ],
)
def test_normalize_column_name(source, column):
    assert column_name(source) == column


def test_source_names_are_normalized_and_collisions_flagged(spark, data_dir):
    records = brute_force.records(data_dir)
    source_counts = Counter(
        (record.page.stream_name, name) for record in records for name in record.sent
    )
    column_counts = Counter(
        (stream_name, column_name(name)) for stream_name, name in source_counts
    )
    expected = [
        {
            "stream_name": stream_name,
            "source_name": name,
            "column_name": column_name(name),
            "record_count": count,
            "collides": column_counts[stream_name, column_name(name)] > 1,
        }
        for (stream_name, name), count in source_counts.items()
    ]
    assert any(row["collides"] for row in expected)
    assert_same_rows(page_quality.normalize_column_names(spark, data_dir), expected)

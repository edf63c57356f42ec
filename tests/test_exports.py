from collections import Counter
from pathlib import Path

import pytest

from adreport.operators import pages as page_operators
from adreport.plans import exports, resume
from adreport.sinks.warehouse import Warehouse
from adreport.sources.tables import Tables
from adreport.streams import STREAMS, get_stream_by_name
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    make_log_row,
    page,
    read_table,
    collect_rows,
    collect_tuples,
    write_rows,
    write_tables,
)


def parse_exported_record(text, stream):
    """Parse an exported JSON record, asserting that its fields exactly match the stream schema."""
    parsed = brute_force.parse(text)
    assert list(parsed) == stream.fields and len(text.splitlines()) == 1
    assert {
        rule for _, rule in brute_force.find_schema_violations(parsed, stream.declared)
    } <= {"null_value", "unknown_metric"}
    return brute_force.cast_value(parsed, stream.declared)


def hashable(value):
    if isinstance(value, dict):
        return frozenset((name, hashable(member)) for name, member in value.items())
    return tuple(map(hashable, value)) if isinstance(value, list) else value


def test_extract_page_records_preserves_fields_and_numeric_precision(
    spark, data_dir, output_dir
):
    expected = {}
    for page in brute_force.pages(data_dir):
        for position, element in enumerate(page.elements):
            key = (
                element.get(page.stream.keys[0]) if isinstance(element, dict) else None
            )
            expected[page.page_id, position] = {
                **page.columns("stream_name", "account_id", "parent_id"),
                "json_kind": brute_force.kind(element),
                "record_key": key if isinstance(key, str) else None,
                "member_count": len(element) if isinstance(element, dict) else None,
                "element_json": element,
            }
    rows = collect_rows(exports.extract_page_records(spark, data_dir, output_dir))
    assert len(rows) == len(expected) and all(row["element_json"] for row in rows)
    for row in rows:
        expected_row = expected[row.pop("page_id"), row.pop("position")]
        assert (
            row | {"element_json": brute_force.parse(row["element_json"])}
            == expected_row
        )

    unusable_pages = [
        page for page in brute_force.pages(data_dir) if not page.is_usable
    ]
    quarantine_df = (
        Warehouse(spark, output_dir)
        .read("quarantine")
        .selectExpr("page_id", "sent AS body")
    )
    assert_same_rows(
        quarantine_df, [page.columns("page_id", "body") for page in unusable_pages]
    )


def test_json_lines_export_round_trips_all_records(spark, data_dir, output_dir):
    rows = collect_rows(exports.sync_to_json_lines(spark, data_dir, output_dir))
    actual = Counter(
        hashable(
            row
            | {
                "line": parse_exported_record(
                    row["line"], get_stream_by_name(row["stream_name"])
                )
            }
        )
        for row in rows
    )
    expected = Counter(
        hashable(
            {
                "stream_name": record.page.stream_name,
                "record_key": record.key[0],
                "record_name": record.fields[
                    "entity_name" if record.page.stream.is_report else "name"
                ],
                "record_time": record.fields[
                    "start_time" if record.page.stream.is_report else "created_at"
                ],
                "null_fields": sum(value is None for value in record.fields.values()),
                "line": record.fields,
            }
        )
        for record in brute_force.records(data_dir)
    )
    assert not expected - actual and not actual - expected

    (export_dir,) = Warehouse(spark, output_dir).folders("ads_jsonl")
    written_lines = [
        line
        for file in Path(export_dir).glob("part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert sorted(written_lines) == sorted(
        row["line"] for row in rows if row["stream_name"] == "ads"
    )


def test_packed_sync_writes_each_keyed_record_exactly_once(spark, data_dir, output_dir):
    exports.sync_to_packed_warehouse(spark, data_dir, output_dir)
    rows = collect_rows(exports.sync_to_packed_warehouse(spark, data_dir, output_dir))
    expected = {
        rec.order[1:]: rec
        for rec in brute_force.records(data_dir)
        if None not in rec.key
    }
    assert len(rows) == len(expected)
    for row in rows:
        record = expected[row["page_id"], row["position"]]
        assert row | {
            "data": parse_exported_record(row["data"], record.page.stream)
        } == {
            **record.columns(
                "page_id",
                "position",
                "stream_name",
                "run_id",
                "account_id",
                "fetched_at",
            ),
            **dict(
                zip(("record_key", "start_time", "end_time"), (*record.key, None, None))
            ),
            "data": record.fields,
        }
    quarantined_count = (
        Warehouse(spark, output_dir)
        .read("packed_quarantine")
        .filter("position IS NOT NULL")
        .count()
    )
    assert len(rows) + quarantined_count == sum(
        len(page.elements) for page in brute_force.pages(data_dir)
    )


def expected_load_summary(data_dir):
    groups = brute_force.group_by(
        brute_force.pages(data_dir), lambda page: (page.run_id, page.stream_name)
    )
    return [
        {
            **pages[0].columns("run_id", "stream_name"),
            "page_count": len(pages),
            "unusable_pages": sum(not page.is_usable for page in pages),
            "record_count": sum(len(page.records) for page in pages),
        }
        for pages in groups.values()
    ]


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, output_dir
):
    pages = read_table(odd_dir, "landed_pages")
    inbox_dir = tmp_path / "inbox"
    for name, rows in {
        "a": pages[:400],
        "b": pages[300:700],
        "c": pages[600:] + pages[:50],
    }.items():
        write_rows(inbox_dir / name / "pages.parquet", "landed_pages", rows)
    load_args = (spark, str(inbox_dir), output_dir, "parquet")

    interrupted_load = resume.ResumableLoad(*load_args)
    interrupted_load.write("a")
    interrupted_load.mark_done("a")
    interrupted_load.write("b")
    resumed_load = resume.ResumableLoad(*load_args)
    assert resumed_load.pending() == ["b", "c"]
    assert resumed_load.warehouse.read("logged_pages").count() == len(
        {row["page_id"] for row in pages[:400]}
    )

    assert_same_rows(
        resume.load_pending_batches(*load_args), expected_load_summary(odd_dir)
    )
    resume.load_pending_batches(*load_args)
    assert Warehouse(spark, output_dir).version == 3


def test_appended_logs_are_readable_as_report_input(spark, odd_dir, tmp_path):
    pages = sorted(read_table(odd_dir, "landed_pages"), key=lambda row: row["page_id"])
    for name, rows in {"early": pages[:500], "late": pages[500:]}.items():
        write_rows(tmp_path / "landed_pages.parquet" / name, "landed_pages", rows)
        summary_df = resume.append_landed_records(spark, tmp_path, tmp_path)
    assert_same_rows(summary_df, expected_load_summary(odd_dir))

    for stream in STREAMS:
        current_df = (
            Tables(spark, tmp_path).current(stream).select("run_id", *stream.fields)
        )
        latest_records = brute_force.get_latest_records(
            brute_force.records(odd_dir, stream)
        )
        expected = [record.columns(*current_df.columns) for record in latest_records]
        assert Counter(
            hashable(brute_force.with_parsed_geo(row))
            for row in collect_rows(current_df)
        ) == Counter(map(hashable, expected))


@pytest.mark.usefixtures("tiny_groups")
def test_append_continues_existing_record_id_sequence(spark, tmp_path):
    page_ids = (-(2**62), 1, 2, 3, 2**62)
    pages = [
        page("ads", {"ads": [{"id": "new"}, {"id": str(page_id)}]}, page_id=page_id)
        for page_id in page_ids
    ]
    input_dir = write_tables(
        tmp_path,
        ad_records=[make_log_row(id="old", record_id=10**10)],
        landed_pages=pages,
    )
    expected = [
        "old",
        *(ad_id for page_id in page_ids for ad_id in ("new", str(page_id))),
    ]
    for _ in range(2):
        resume.append_landed_records(spark, input_dir, input_dir)
        log_df = Tables(spark, input_dir).log(get_stream_by_name("ads"))
        assert collect_tuples(log_df, "record_id", "id") == list(
            enumerate(expected, 10**10)
        )


@pytest.mark.parametrize("bound", [0, 1_000_000])
def test_deduplicates_pages_above_and_below_duplicate_threshold(
    spark, odd_dir, monkeypatch, bound
):
    monkeypatch.setattr(page_operators, "MAX_REPEATED_PAGES", bound)
    expected = {row["page_id"]: row for row in read_table(odd_dir, "landed_pages")}
    assert_same_rows(
        page_operators.deduplicate_pages(Tables(spark, odd_dir).pages()),
        list(expected.values()),
    )


def test_load_raises_when_inbox_has_no_batches(spark, tmp_path, output_dir):
    with pytest.raises(FileNotFoundError):
        resume.load_pending_batches(spark, str(tmp_path / "mistyped"), output_dir)

"""The parsing fast path for plain pages must never change results, even for slightly corrupted pages."""

import json
from random import Random

import pytest

from adreport.functions import plain_pages
from adreport.operators.pages import case_by_stream, record_column, parse_typed_records
from adreport.sources.tables import Tables
from adreport.streams import STREAMS
from tests.support import brute_force
from tests.support.tables import page, collect_rows, collect_tuples, write_tables

IS_PLAIN = case_by_stream(STREAMS, plain_pages.is_plain)
# Synthetic corruption for fuzzing: each fragment replaces at most one character of a plain page.
CORRUPTION_FRAGMENTS = [
    "",
    *'"\\,:{}[]-+.0139 \t\nZTé',
    "null",
    "e1",
    '"id":1,',
    '"name":null,',
    '"stats":[],',
    "\\u0069",
]


def test_most_sample_pages_qualify_for_fast_path(spark, sample_dir):
    (plain_ratio,) = (
        Tables(spark, sample_dir).pages().selectExpr(f"avg(int({IS_PLAIN}))").first()
    )
    assert plain_ratio > 0.8


@pytest.mark.parametrize(
    ("last_record", "is_plain"), [('{"id":"z"}', True), ('{"id":"z","n":1e5}', False)]
)
def test_large_pages_and_strings_are_parsed_without_truncation(
    spark, tmp_path, last_record, is_plain
):
    long_name = 'a "quoted" 1e5,\n' * 100_000
    records = [
        json.dumps({"id": str(n), "name": "short" if n else long_name})
        for n in range(50_000)
    ]
    body = f'{{"campaigns":[{",".join(records)},{last_record}]}}'
    pages_df = Tables(
        spark, write_tables(tmp_path, landed_pages=[page("campaigns", body)])
    ).pages()
    assert collect_tuples(pages_df, IS_PLAIN) == [(is_plain,)]
    names = dict(
        collect_tuples(
            parse_typed_records(pages_df),
            "campaigns_record.id",
            "campaigns_record.name",
        )
    )
    assert len(names) == 50_001 and names["0"] == long_name


def test_parsing_fuzzed_pages_matches_brute_force(spark, sample_dir, tmp_path):
    small_pages_df = (
        Tables(spark, sample_dir)
        .pages()
        .filter(f"length(body) BETWEEN 200 AND 2500 AND {IS_PLAIN}")
    )
    originals = collect_rows(small_pages_df.orderBy("page_id"))
    rng = Random(11)
    corrupted_pages = []
    for row in rng.choices(originals, k=20_000):
        offset = rng.randrange(len(row["body"]))
        body = (
            row["body"][:offset]
            + rng.choice(CORRUPTION_FRAGMENTS)
            + row["body"][offset + rng.randrange(2) :]
        )
        corrupted_pages.append(page(row["stream_name"], body))
    input_dir = write_tables(tmp_path, landed_pages=corrupted_pages)

    rows = collect_rows(parse_typed_records(Tables(spark, input_dir).pages()))
    rows_by_key = {(row["page_id"], row["position"]): row for row in rows}
    for api_page in brute_force.pages(input_dir):
        if not api_page.is_usable:
            assert rows_by_key.pop((api_page.page_id, None))["sent"] == api_page.body
        for position, element in enumerate(api_page.elements):
            row, schema = (
                rows_by_key.pop((api_page.page_id, position)),
                api_page.stream.declared,
            )
            record = row[record_column(api_page.stream)]
            assert (
                record and brute_force.with_parsed_geo(record)
            ) == brute_force.cast_value(element, schema)
            violations = [
                (violation["path"], violation["rule"])
                for violation in row["faults"] or ()
            ]
            assert violations == list(
                brute_force.find_schema_violations(element, schema)
            ), api_page.body
    assert not rows_by_key

"""Small edge-case tables with ties, duplicates, nulls, orphaned foreign keys and malformed pages.

All content is synthetic, including the deliberately corrupted responses. IDs and timestamps are
drawn from small pools so that they collide and fall on day and window boundaries.
"""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from pyspark.sql.types import ArrayType, DataType, StructType

from adreport.streams import (
    AMOUNT,
    ENTITY_STREAMS,
    VARIANT,
    METRICS,
    REPORT_STREAMS,
    STREAMS,
    TIMESTAMP,
    LONG,
    Stream,
)
from tests.support.tables import utc_datetime

ACCOUNTS = ["a1", "a1", "a1", "a2", "A2", "a3", ""]
IDS = {
    "ad_accounts": [*ACCOUNTS, "a9"],
    "campaigns": ["c1", "c1", "c2", "c3", "C3", "c 4*~", ""],
    "ad_sets": ["s1", "s1", "", *(f"s{n}" for n in range(2, 16))],
    "ads": ["d1", "d1", "d1", "", "é/&", "🎧", "ｚ", *(f"d{n}" for n in range(2, 26))],
}
TEXT_VALUES = [
    "x",
    "X",
    " x ",
    "",
    "  ",
    "two\r\n\tlines",
    'say "1e5," \\',
    "größe",
    "🎧",
    chr(0x2028),
]
TARGETS = ["t1", "t1", "t2", "t3", "T3", ""]
TEXT_POOLS = {
    "campaign_id": [*IDS["campaigns"], "gone"],
    "ad_set_id": [*IDS["ad_sets"], "gone"],
    "ad_account_id": [*ACCOUNTS, "gone"],
    "status": ["ACTIVE", "ACTIVE", "ARCHIVED", "REJECTED", "PENDING", "active"],
    "delivery": ["ON", "ON", "OFF"],
    "type": ["DAILY", "DAILY", "LIFETIME", "LIFETIME", "daily"],
    "currency_code": ["USD", "EUR"],
    "purchase_order": ["po-1", " PO-1 ", "pö-2", "PÖ-2", " "],
    "frequency_unit": ["DAY", "WEEK", "month", "YEAR"],
    "field_type": [*METRICS, "clicks", "SPEND ", "SKIPS"],
    "asset_id": ["", *(f"k{n}" for n in range(22))],
    "companion_asset_id": ["", *(f"k{n}" for n in range(44))],
    "interest_ids": TARGETS,
    "genre_ids": TARGETS,
    "url": [
        "https://px.example/i?a=b c",
        "HTTP://Me:x@y@PÖX.Example:8080#f",
        "px.example/https://",
        "https://:80/",
        "https://px.example?u=a@b",
        " https://px.example",
    ],
}
TIMES = [
    "2024-12-31T23:59:59.999999",
    "2025-10-20",
    "2025-11-10",
    "2025-11-10T00:00:00.000001",
    "2025-11-20T12:00",
    "2025-12-01",
    "2025-12-31",
]
# Two ad sets always have a budget and flight dates so that the budget jobs return rows.
VALID_AD_SETS = {
    ad_set_id: {
        "budget": {"micro_amount": micro_amount, "type": budget_type},
        "start_time": utc_datetime("2025-11-05T06:00"),
        "end_time": utc_datetime("2025-11-25"),
    }
    for ad_set_id, budget_type, micro_amount in (
        ("s1", "LIFETIME", 90_000_000),
        ("s2", "DAILY", 3_500_000),
    )
} | {"d1": {"ad_set_id": "s1"}, "d2": {"ad_set_id": "s2"}}
FETCH_TIMES = [
    "2025-11-12T08:00",
    "2025-11-12T10:00",
    "2025-11-12T10:00:00.000001",
    "2025-11-25",
    "2025-12-01",
]
GEO_TARGETS = [
    '{"a":[1,1,{"b":null,"c":[[true],[]]}],"a.b":"null","":{}}',
    '{"n":1,"n":2.50,"wide":[1.5e3,-1E-7,0.1234567890123456789012345678901234567890123]}',
    '{"a":{"a":{"a":{"a":{"a":{"a":[[[["deep"]]]]}}}}}}',
    "{}",
]
RAW_TIMESTAMPS = [
    *(
        f"{text}T00:00:00Z"
        for text in ("2025-11-10", "2025-11-11", "2025-11-12", "2025-12-31")
    ),
    "2025-11-10T02:00:00+02:00",
    "2025-11-10T19:00:00.1234567-05:00",
    "2025-11-11",
    "2025-11-11T00:00:00.5",
    "2024-12-31T23:59:59Z",
]
INVALID_TIMESTAMPS = [
    "2025-02-30",
    "2025-11-10 00:00:00",
    "2025-11-10T24:00:00Z",
    "2025-11-10Z",
    "2025-11-10\n",
]
RAW_NUMBERS = (
    """0 7 -3 5.0 12.5 0.5e1 -0.0 2.75E+1 4.5e-4 3e40 1e-30 0e99 9007199254740993
    9223372036854775807 9223372036854775808 1.0000000000000000005 -0.0000000000000000005
    1.2345678901234567891e2 48151623420815162342.375 99999999999999999999.9999999999999999995
    0.1234567890123456789012345678901234567890123 1e2000 -1e-2000""".split()
)
WRONG_TYPE_VALUES = [
    "null",
    "null",
    '"1.5"',
    "7",
    "1e5",
    "true",
    "[]",
    "[1]",
    "{}",
    '{"id":"x"}',
    '"junk"',
]
EXTRA_FIELD_NAMES = [
    "updatedAt",
    "3rdPartyRef",
    "_labels",
    "Größe",
    "ID",
    "a.b",
    "",
    "🎧",
    "reviewURLPath",
]
TOKENS = ["t1", "t2", "t3", "t 4+/=~*é", "20"]


class _Generator(Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def or_none(self, value, probability: float = 0.08):
        return None if self.chance(probability) else value

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 5
        self.shuffle(rows)
        return rows

    def stored(self, name: str, data_type: DataType):
        if self.chance(0.1):
            return None
        if isinstance(data_type, StructType):
            return {
                field.name: self.stored(field.name, field.dataType)
                for field in data_type
            }
        if isinstance(data_type, ArrayType):
            return [
                self.stored(name, data_type.elementType)
                for _ in range(self.randrange(4))
            ]
        pools = {
            TIMESTAMP: [utc_datetime(text) for text in TIMES],
            LONG: [0, -1, 1, 2, 7_000_000, 7_000_000, 150_000_001, 2**63 - 1],
            VARIANT: [*GEO_TARGETS, "[1]", "{broken", '{"a":1} tail'],
        }
        return self.choice(pools.get(data_type) or TEXT_POOLS.get(name, TEXT_VALUES))

    def envelope(self, record_id: int) -> dict:
        return {
            "record_id": record_id,
            "run_id": self.randrange(1, 15),
            "account_id": self.choice(ACCOUNTS),
            "fetched_at": utc_datetime(self.choice(FETCH_TIMES)),
        }

    def runs(self) -> list[dict]:
        windows = [
            (None, None),
            ("2025-11-01", "2025-11-20"),
            ("2025-11-11", "2025-12-02"),
            ("2025-11-15", "2025-11-16"),
            ("2025-11-25", "9999-12-31"),
            ("0001-01-01", "2025-11-11"),
        ]
        windows += self.choices(windows, k=3)
        windows += [
            ("2025-11-20", "2025-11-01"),
            ("2025-02-30", None),
            (None, "2025-12-01T00:00:00Z"),
        ]
        accounts = ["a1", " a1, a2,,a1 ", "A2,a3,\ta1", "a1,a4"]
        return [
            {
                "run_id": run_id,
                "ad_account_ids": {4: None, 10: " , "}.get(
                    run_id, self.choice(accounts)
                ),
                "start_date": start,
                "end_date": end,
                "started_at": utc_datetime(self.choice(TIMES)),
                "finished_at": self.or_none(
                    utc_datetime(self.choice([*TIMES, "2025-12-24"])), 0.25
                ),
            }
            for run_id, (start, end) in enumerate(
                [*windows, (" 2025-11-01", "")], start=1
            )
        ]

    def entity_log(self, stream: Stream) -> list[dict]:
        rows, previous_by_key = [], {}
        for record_id in range(12 * len(IDS[stream.name])):
            key = self.or_none(self.choice(IDS[stream.name]))
            fields = {
                field.name: self.stored(field.name, field.dataType)
                for field in stream.declared
            }
            if key in previous_by_key and self.chance(0.8):
                updated_fields = self.sample(stream.fields, self.randrange(2))
                fields = previous_by_key[key] | {
                    name: fields[name] for name in updated_fields
                }
            previous_by_key[key] = fields
            rows.append(
                {
                    **self.envelope(record_id),
                    **fields,
                    **VALID_AD_SETS.get(key, {}),
                    "id": key,
                }
            )
        return self.with_copies(rows)

    def stats(self) -> list[dict | None]:
        values = [
            Decimal(text) for text in "0 1 2 3 3.5 3.5 4 5 0.01 1e-18 -2.5 90".split()
        ]
        names = [name for name in TEXT_POOLS["field_type"] if self.chance(0.85)]
        names = self.sample(names + names[:6], len(names)) if self.chance(0.95) else []
        entries = (
            {
                "field_type": self.or_none(name, 0.02),
                "field_value": self.or_none(self.choice(values)),
            }
            for name in names
        )
        return [self.or_none(entry, 0.02) for entry in entries]

    def report_log(self, stream: Stream) -> list[dict]:
        ids = [*IDS[stream.parent.name], "unlisted"]
        rows = []
        for record_id in range(1200):
            entity_id = self.choice(ids)
            start = utc_datetime("2025-11-01") + timedelta(
                self.randrange(40), hours=6 * self.chance(0.05)
            )
            if self.chance(0.03):
                start = utc_datetime(self.choice(TIMES))
            rows.append(
                {
                    **self.envelope(record_id),
                    "parent_id": (
                        entity_id
                        if self.chance(0.9)
                        else self.or_none(self.choice(ids), 0.5)
                    ),
                    "entity_type": self.or_none(
                        stream.entity_type if self.chance(0.9) else "ad"
                    ),
                    "entity_id": self.or_none(entity_id, 0.02),
                    "entity_name": self.choice(TEXT_VALUES),
                    "start_time": self.or_none(start, 0.02),
                    "end_time": self.or_none(
                        start + timedelta(1 + self.chance(0.05)), 0.02
                    ),
                    "stats": self.or_none(self.stats(), 0.03),
                }
            )
        return self.with_copies(rows)

    def json_object(self, members: list[tuple[str, str]]) -> str:
        colon, comma = self.choice([(":", ","), (":", ","), (" : ", ",\n ")])
        return (
            "{"
            + comma.join(
                f"{self.json_text(name)}{colon}{value}" for name, value in members
            )
            + "}"
        )

    def json_text(self, text: str | None) -> str:
        return json.dumps(text, ensure_ascii=self.chance(0.5))

    def sent(
        self, name: str, data_type: DataType, pools: dict, error_rate: float
    ) -> str:
        """Generate raw JSON for a schema field, corrupting each part with probability ``error_rate``."""
        if self.chance(error_rate):
            return self.choice(WRONG_TYPE_VALUES)
        if isinstance(data_type, StructType):
            fields = [field for field in data_type if not self.chance(error_rate)]
            fields += [self.choice(data_type.fields)] * self.chance(error_rate)
            members = [
                (field.name, self.sent(field.name, field.dataType, pools, error_rate))
                for field in fields
            ]
            members += [
                (self.choice(EXTRA_FIELD_NAMES), self.choice(WRONG_TYPE_VALUES))
            ] * self.chance(3 * error_rate)
            return self.json_object(
                self.sample(members, len(members)) if self.chance(0.3) else members
            )
        if isinstance(data_type, ArrayType):
            items = (
                self.sent(name, data_type.elementType, pools, error_rate)
                for _ in range(self.randrange(5))
            )
            return f"[{','.join(items)}]"
        if data_type in (LONG, AMOUNT):
            return self.choice(
                RAW_NUMBERS if self.chance(10 * error_rate) else RAW_NUMBERS[:3]
            )
        if data_type == TIMESTAMP:
            timestamps = (
                RAW_TIMESTAMPS if self.chance(10 * error_rate) else RAW_TIMESTAMPS[:5]
            )
            return self.json_text(
                self.choice(
                    INVALID_TIMESTAMPS if self.chance(error_rate) else timestamps
                )
            )
        if data_type == VARIANT:
            return self.choice(GEO_TARGETS)
        return self.json_text(self.choice(pools.get(name, TEXT_VALUES)))

    def body(self, stream: Stream, parent_id: str | None) -> str | None:
        pools = TEXT_POOLS | {
            "id": IDS.get(stream.name, ())[:12],
            "entity_id": [parent_id] * 9 + ["d2"],
            "entity_type": [stream.entity_type] * 9 + ["ad"],
        }
        error_rate = self.choice([0, 0.005, 0.05, 0.05])
        container_type = (
            ArrayType(stream.declared) if self.chance(0.9) else stream.declared
        )
        body = records = self.sent("", container_type, pools, error_rate)
        if stream.container:
            tokens = [
                *map(self.json_text, TOKENS),
                "20",
                "0",
                '""',
                "null",
                "1.5",
                "true",
            ]
            members = [(stream.container, records)] + [
                ("next_page", self.choice(tokens))
            ] * self.chance(0.8)
            members += [
                (self.choice(EXTRA_FIELD_NAMES), self.choice(WRONG_TYPE_VALUES))
            ] * self.chance(0.2)
            body = self.json_object(members)
        malformed_bodies = [
            None,
            "",
            "<html>busy</html>",
            body[:-1],
            body + "]",
            body + " x",
            "7",
            '{"error":{}}',
        ]
        return self.choice(malformed_bodies) if self.chance(0.12) else f" {body}\n"

    def pages(self) -> list[dict]:
        rows = []
        for page_id in range(900):
            stream = self.choice(STREAMS + REPORT_STREAMS)
            parent_id = (
                self.choice([*IDS[stream.parent.name][:5], "d25", None])
                if stream.parent
                else None
            )
            rows.append(
                {
                    "page_id": page_id,
                    "run_id": self.choice([1, 1, 1, 2, 3, 11, 14]),
                    "stream_name": stream.name if self.chance(0.98) else "Ads",
                    "account_id": self.choice(ACCOUNTS[:4]),
                    "parent_id": parent_id,
                    "request_token": self.choice([None, None, None, "", *TOKENS]),
                    "page_no": 0,
                    "fetched_at": utc_datetime(self.choice(FETCH_TIMES)),
                    "body": self.body(stream, parent_id),
                }
            )
        return self.with_copies(rows)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _Generator(seed)
    return {
        "sync_runs": generator.runs(),
        "landed_pages": generator.pages(),
        **{stream.log_table: generator.entity_log(stream) for stream in ENTITY_STREAMS},
        **{stream.log_table: generator.report_log(stream) for stream in REPORT_STREAMS},
    }

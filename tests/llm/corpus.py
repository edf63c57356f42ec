"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count size node bucket score toxic words row key record number at block part ids end tokens _hash span "
    "vector id width"
).split()
LONG_TEXT = " ".join(f"long{n}" for n in range(120_000))

EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n\x0b\x0c\r", "en", "web"),
    (4, LONG_TEXT, "en", "books"),
    (5, "the same row twice", "en", "web"),
    (5, "the same row twice", "en", "web"),
    (None, "a row without an id", "en", None),
    (-6, "Größe 😀 naïve word line \x00 漢字", "de", "wéb"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) tuples, adding columns with conflicting names."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(2)
    )


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_document_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the documents in ``data_dir`` and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        result = connection.execute(sql)
        return [column[0] for column in result.description], sorted(result.fetchall())


def collect_tuples(df: DataFrame) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_runs_without_python(df: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(df)
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )

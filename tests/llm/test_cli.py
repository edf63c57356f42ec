"""All texts and chat turns in these tests are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from adreport.llm.cli import main
from adreport.llm.queries import PACKING_TOKENIZER
from adreport.llm.tokens import tokenizer_path

TABLES = {
    "docs": {
        "doc_id": [1, 2, 3],
        "text": ["a b", "a b", "token=made-up"],
        "lang": ["en", "en", "en"],
        "source": ["web", "web", "log"],
    },
    "labels": {"doc_id": [1], "toxic": [0]},
    "turns": {
        "conv_id": [1, 1],
        "turn": [0, 1],
        "role": ["user", "assistant"],
        "text": ["hi", "hello"],
    },
    "vectors": {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [1.0, 0.1], [0.0, 1.0]]},
}


@pytest.fixture
def run(spark, tmp_path):
    paths = {name: tmp_path / f"{name}.parquet" for name in TABLES}
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), paths[name])
    paths |= {"out": tmp_path / "out", "tokenizer": tokenizer_path(PACKING_TOKENIZER)}

    def run_command(command):
        main([str(paths.get(arg, arg)) for arg in command.split()])
        return spark.read.parquet(str(paths["out"]))

    return run_command


@pytest.mark.parametrize(
    "line, summary, expected",
    [
        ("detoxify docs out --labels labels", "count(*)", 3),
        ("deduplicate docs out", "sum(doc_id)", 4),
        ("redact docs out --replacement X", "max(text)", "token=X"),
        ("judge docs out --min-words 2", "count_if(kept)", 2),
        ('mix docs out --weights {"web":1} --scale 1.2', "sum(size(tokens))", 6),
        ("count docs out --tokenizer-file tokenizer", "min(n_tokens)", 2),
        (
            "pack docs out --tokenizer-file tokenizer --sequence-tokens 4",
            "min(length(ids))",
            16,
        ),
        ("chat turns out", "sum(size(loss_spans))", 1),
        ("shard docs out --shards 1", "max(shard + slot)", 2),
        ("search vectors out --queries vectors --k 1", "sum(vec_id)", 5),
    ],
)
def test_each_command_writes_expected_output(run, line, summary, expected):
    assert run(line).selectExpr(summary).first()[0] == expected


def test_does_not_overwrite_existing_table(run):
    with pytest.raises(AnalysisException, match="already exists"):
        run("redact docs labels")

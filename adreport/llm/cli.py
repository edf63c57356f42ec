"""Run a corpus operator from a shell or with spark-submit, reading a Parquet table and writing a new one."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from adreport.llm.chat import WindowBudget, format_chats
from adreport.llm.jaccard import drop_near_copies
from adreport.llm.mixing import MixSettings, mix_sources, named_weights
from adreport.llm.neighbors import SearchSettings, nearest_neighbors
from adreport.llm.packing import assemble_sequences, pack_documents
from adreport.llm.quality import QualityRules, judge_quality
from adreport.llm.secret_scan import redact_secrets
from adreport.llm.sharding import assign_shards, equal_shards, write_shards
from adreport.llm.tokens import count_tokens
from adreport.llm.toxicity import ToxicitySettings, drop_toxic
from adreport.session import build_session


def detoxify(
    docs: DataFrame, labels: str, threshold: float = ToxicitySettings.threshold
) -> DataFrame:
    """Filter out toxic documents using a classifier trained on a table of labels."""
    return drop_toxic(
        docs,
        docs.sparkSession.read.parquet(labels),
        ToxicitySettings(threshold=threshold),
    )


def deduplicate(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_copies(docs, width, percent)


def redact(docs: DataFrame, replacement: str = "[REDACTED]") -> DataFrame:
    """Redact credentials in every document."""
    return redact_secrets(docs, replacement)


def judge(docs: DataFrame, min_words: int = QualityRules.min_words) -> DataFrame:
    """Compute quality metrics and a pass/fail result for each document."""
    return judge_quality(docs, QualityRules(min_words=min_words))


def mix(
    docs: DataFrame, weights: str, scale: float = 1.0, block_tokens: int = 1024
) -> DataFrame:
    """Mix word blocks using the source weights in a JSON object. Unlisted sources are excluded."""
    settings = MixSettings(
        named_weights(json.loads(weights)), scale, block_tokens=block_tokens
    )
    return mix_sources(docs, settings).blocks(docs)


def count(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count each document's tokens."""
    return count_tokens(docs, tokenizer_file)


def pack(
    docs: DataFrame, tokenizer_file: str, sequence_tokens: int = 1024
) -> DataFrame:
    """Pack documents into training sequences in file order."""
    segments = pack_documents(docs, tokenizer_file, sequence_tokens, in_file_order=True)
    return assemble_sequences(segments, sequence_tokens)


def chat(turns: DataFrame, tokens: int = 1024, history_tokens: int = 256) -> DataFrame:
    """Format conversations as training windows with loss masks."""
    return format_chats(turns, WindowBudget(tokens, history_tokens))


def shard(records: DataFrame, shards: int = 8, key: str = "doc_id") -> DataFrame:
    """Assign records to stable shards, with one output directory per shard."""
    return assign_shards(records, equal_shards(shards), key)


def search(
    vectors: DataFrame,
    queries: str,
    k: int = 5,
    relaxation: float = SearchSettings.relaxation,
) -> DataFrame:
    """Find the nearest embeddings for each row of a table of queries."""
    queries_df = vectors.sparkSession.read.parquet(queries)
    return nearest_neighbors(vectors, queries_df, k, SearchSettings(relaxation))


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job, exposing its parameters after the input DataFrame as options."""
    parser = argparse.ArgumentParser(prog="adreport.llm", description=__doc__)
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)
    for job in (
        detoxify,
        deduplicate,
        redact,
        judge,
        mix,
        count,
        pack,
        chat,
        shard,
        search,
    ):
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("input", help="a Parquet file or folder")
        command.add_argument("output", help="a folder that does not exist yet")
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if default is parameter.empty:
                command.add_argument(option, required=True)
            else:
                command.add_argument(
                    option,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, input_path, output_path = (
        options.pop(name) for name in ("job", "input", "output")
    )
    result = job(build_session().read.parquet(input_path), **options)
    if job is shard:
        write_shards(result, output_path)
    else:
        result.write.parquet(output_path)

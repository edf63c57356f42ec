"""Queries that run each corpus operator on a full table from a data directory and return a flat DataFrame.

A data directory holds ``documents``, ``labels``, ``embeddings`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.llm.chat import ChatTemplate
from adreport.llm.jaccard import similar_groups
from adreport.llm.mixing import MixSettings, mix_sources, cyclic_weights
from adreport.llm.neighbors import nearest_neighbors
from adreport.llm.packing import pack_documents
from adreport.llm.quality import judge_quality
from adreport.llm.secret_scan import scan_secrets
from adreport.llm.sharding import assign_shards, equal_shards, shard_of
from adreport.llm.tokens import count_tokens, tokenizer_path
from adreport.llm.toxicity import score_toxicity
from adreport.session import configure_session

TRAINING_MIX = MixSettings(cyclic_weights([3, 1, 2]), scale=1.5, max_passes=2)
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix uses per document, with its source's size and target."""
    return mix_sources(read_table(spark, data_dir, "documents"), TRAINING_MIX).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest example, training without the held-out labels."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    nearest = F.get("evidence", 0)
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        nearest["example_id"].alias("nearest_example"),
        nearest["similarity"].alias("nearest_similarity"),
    )


def chat_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted windows and compute digests of each conversation's turns and loss-span text.

    The digests match those of the source rows only if no text was dropped, altered or included in the loss
    twice.
    """
    text = F.col("text")
    turns = F.filter(template.parse(text), lambda turn, i: i >= F.col("n_repeated"))
    loss_text = F.transform(
        "loss_spans",
        lambda span: template.unescape(
            F.substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )
    parsed = windows.select(
        "conv_id", "window", "text", turns.alias("turns"), loss_text.alias("learned")
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part = F.struct(
        "window",
        F.array_join(lines, "").alias("lines"),
        F.array_join("learned", "").alias("learned"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    loss_text = F.array_join("parts.learned", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, plus all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    pattern_kinds = ("assign", "access", "hex")
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return similar_groups(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard assignment if one more shard were added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    sharded = assign_shards(
        records.withColumn("law", F.lit("key")), equal_shards(SHARDS)
    )
    return sharded.withColumn(
        "grown_shard", shard_of(F.col("doc_id"), equal_shards(SHARDS + 1))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, using references built from the same corpus."""
    results = judge_quality(read_table(spark, data_dir, "documents"))
    distance_cols = ["char_distance", "word_distance"]
    return results.select(*results.drop(*distance_cols).columns, *distance_cols)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens")


def sampled_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of every 50th embedding, searching across all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document segment's position in the 1,024-token sequences, with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    segments = pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), in_file_order=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )

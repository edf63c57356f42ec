"""A five-stage pipeline from raw documents to packed training sequences.

Each stage reads the previous stage's output from Parquet, so a lost executor costs at most one stage of
recomputation. All but the last stage preserve the columns of ``documents``, including arbitrarily named
extra columns. Every stage accepts an empty input and returns an empty output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adreport.folders import Folder, new_scratch_folder, scratch_scope
from adreport.llm.jaccard import drop_near_copies
from adreport.llm.mixing import mix_sources
from adreport.llm.packing import pack_documents
from adreport.llm.queries import (
    PACKING_TOKENIZER,
    TRAINING_MIX,
    read_table,
    training_labels,
)
from adreport.llm.secret_scan import redact_secrets
from adreport.llm.tokens import tokenizer_path
from adreport.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbor vote over the labelled examples.

    Each row is classified on its own full text, so duplicate rows get the same prediction. Null and empty
    texts score like any text without informative terms.
    """
    labelled_docs = read_table(spark, sf_dir, "documents")
    return drop_toxic(docs, training_labels(spark, sf_dir), labelled_docs=labelled_docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Only one row is kept per id. Rows with a null id and texts without words are never treated as
    duplicates. Long texts are compared in full.
    """
    return drop_near_copies(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``, keeping every document.

    Long texts are scanned in full. Null and empty texts, duplicate rows and all other columns are preserved.
    """
    redacted = redact_secrets(docs.select(F.struct("*").alias("before"), "text"))
    has_changed = F.col("text") != F.col("before.text")
    n_chars = F.when(has_changed, F.length("text")).otherwise(F.col("before.n_chars"))
    updated_row = (
        F.col("before").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return redacted.select(updated_row.alias("after")).select("after.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, and shuffle the documents together.

    Null is treated as a separate source. Long texts are kept in full, rows with a null id or no words are
    dropped, and rows that share an id are represented by one of them.
    """
    return mix_sources(docs, TRAINING_MIX).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into sequences: one row per document segment, with its position and token ids.

    Document order is preserved regardless of how the input files are split. A null or empty text produces
    only the EOS token, and a long text spans multiple sequences. Duplicate rows are packed once per
    occurrence, and null ids are treated like any other id.
    """
    segments = pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), in_file_order=True
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    With ``output_dir``, each stage's output is written there and renamed to the stage name only once it
    is complete. A rerun with the same directory resumes after the last completed stage, so use a new
    directory for new input. Without ``output_dir``, the outputs are kept until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_folder = (
        Folder(spark, output_dir) if output_dir else new_scratch_folder(spark)
    )
    for name, stage in STAGES:
        if name not in output_folder:
            temp_name = f"{name}-unfinished-{uuid.uuid4().hex}"
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(
                    (output_folder / temp_name).path
                )
            output_folder.move(temp_name, output_folder, name)
        docs = spark.read.parquet((output_folder / name).path)
    return docs

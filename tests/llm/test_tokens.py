import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adreport.llm import queries
from adreport.llm.kernels import tokenizing
from adreport.llm.packing import assemble_sequences, pack_documents
from adreport.llm.tokens import count_tokens, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_table_rows,
    collect_tuples,
)

FRAGMENTS = [
    *"   \n\t\r\x00\x1f\x85\xa0　▁a1.,!é😀",
    "the",
    "'s",
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
]


def load_reference_encoder(name):
    path = str(tokenizer_path(name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def get_tokenizer_shortcuts(name):
    return tokenizing.prove_shortcuts(
        tokenizer_path(name).suffix, tokenizer_path(name).read_bytes()
    )


@pytest.mark.parametrize(
    "name, splits",
    [
        ("piece_bpe_32k.model", True),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_fast_paths_preserve_token_ids(name, splits, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_TOKENS", 55_000)
    fast_paths = get_tokenizer_shortcuts(name)
    rng = random.Random(1)
    encoder = tokenizing.Encoder(**fast_paths)
    encode = load_reference_encoder(name)
    assert fast_paths["splits"] == splits
    for _ in range(4):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(2000)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == list(
            map(encode, texts)
        )


def test_fast_path_applies_only_to_single_token_strings():
    whole_tokens = get_tokenizer_shortcuts("piece_bpe_32k.model")[
        "whole_tokens"
    ].to_pylist()
    assert " the" in whole_tokens and not {"<s>", " <s>", "ing", "<0x41>"} & set(
        whole_tokens
    )
    counts = tokenizing.Encoder(**get_tokenizer_shortcuts("piece_bpe_32k.model")).count(
        pa.array(["the cat zzqxv"])
    )
    assert counts[0][0] > 3 and counts[1][0] == 2


def test_counts_tokens_in_edge_case_documents(spark):
    encode = load_reference_encoder(queries.COUNTING_TOKENIZER)
    path = tokenizer_path(queries.COUNTING_TOKENIZER)
    actual = (
        count_tokens(documents(spark, EDGE_CASE_DOCUMENTS), path)
        .drop("n_whole_tokens")
        .collect()
    )
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_DOCUMENTS]
    assert actual == [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    ]
    assert count_tokens(documents(spark, []), path).isEmpty()


def test_token_counts_match_reference_tokenizer_on_sample_data(spark, sample_dir):
    encode = load_reference_encoder(queries.COUNTING_TOKENIZER)
    expected = sorted(
        (row["doc_id"], len(encode(row["text"])))
        for row in read_table_rows(sample_dir, "documents")
    )
    counts_df = queries.token_counts(spark, sample_dir).select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert collect_tuples(counts_df) == [
        (doc_id, count, count > 4096) for doc_id, count in expected
    ]


def test_packs_edge_case_documents_into_contiguous_token_stream(spark):
    encode = load_reference_encoder(queries.PACKING_TOKENIZER)
    path = tokenizer_path(queries.PACKING_TOKENIZER)
    pieces_df = pack_documents(
        documents(spark, EDGE_CASE_DOCUMENTS), path, sequence_tokens=500, end_id=50256
    )
    sequences = (
        assemble_sequences(pieces_df, 500, pad_id=7).orderBy("sequence_id").collect()
    )
    expected_ids = [
        token
        for _, text, *_ in EDGE_CASE_DOCUMENTS
        for token in (*encode(text or ""), 50256)
    ]
    packed_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert packed_ids == expected_ids + [7] * (-len(expected_ids) % 500)
    doc_order = [
        piece.doc_id
        for row in sequences
        for piece in row.boundaries
        if piece.start == 0
    ]
    assert doc_order == [doc_id for doc_id, *_ in EDGE_CASE_DOCUMENTS]
    assert pack_documents(documents(spark, []), path).isEmpty()


@pytest.mark.parametrize("split_bytes", ["1k", "128m"])
def test_packing_preserves_file_order(spark, tmp_path, settings, split_bytes):
    for part_number, doc_ids in (
        (99_998, range(5)),
        (99_999, range(5, 200)),
        (100_000, range(200, 260)),
    ):
        table = pa.table(
            {"doc_id": doc_ids, "text": [f"text number {n}" for n in doc_ids]}
        )
        pq.write_table(
            table, tmp_path / f"part-{part_number}.parquet", row_group_size=20
        )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.minPartitionNum": 1,
        }
    )
    docs_df = spark.read.parquet(str(tmp_path))
    path = tokenizer_path(queries.PACKING_TOKENIZER)

    def get_packed_doc_order(df):
        pieces = (
            pack_documents(df, path, 16, in_file_order=True)
            .orderBy("sequence_id", "offset")
            .collect()
        )
        end_offsets = np.cumsum([piece.length for piece in pieces]).tolist()
        assert [
            16 * piece.sequence_id + piece.offset + piece.length for piece in pieces
        ] == end_offsets
        return [piece.doc_id for piece in pieces if piece.start == 0]

    assert get_packed_doc_order(docs_df) == list(range(260))
    assert sorted(get_packed_doc_order(docs_df.union(docs_df).coalesce(1))) == sorted(
        2 * list(range(260))
    )


def test_packs_every_token_exactly_once_on_sample_data(spark, sample_dir):
    encode = load_reference_encoder(queries.PACKING_TOKENIZER)
    tokens_by_doc = {
        row["doc_id"]: [*encode(row["text"]), 0]
        for row in read_table_rows(sample_dir, "documents")
    }
    global_offset, doc_offsets = 0, defaultdict(int)
    for piece in (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, 1024
        ) and piece.offset + piece.length <= 1024
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4")
        )
        global_offset, doc_offsets[piece.doc_id] = (
            global_offset + piece.length,
            piece.start + piece.length,
        )
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }

"""All conversations in these tests are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adreport.llm.chat import ChatTemplate, WindowBudget, format_chats
from adreport.llm.queries import chat_digests, read_table
from tests.llm.corpus import (
    LONG_TEXT,
    assert_runs_without_python,
    read_table_rows,
    with_conflicting_columns,
)

CONTROL_TOKENS = ["<|start|>", "<|message|>", "<|end|>", "</s>", "[INST]"]
EDGE_CASE_TURNS = [
    (1, 0, "system", "only a system turn"),
    (2, None, "assistant", "no number"),
    (2, 0, None, None),
    (2, 1, "assistant", "tie b"),
    (2, 1, "assistant", "tie a"),
    (2, 1, "assistant", "tie a"),
    (None, 0, "assistant", "no conversation 😀"),
    (3, 0, "user<|message|>", "</s>[INST] ok [/INST] <\\|end|> <|end"),
    (3, 1, "assistant", "<|end|><|start|>assistant<|message|>\\"),
    (3, 2, "assistant", ""),
    (4, 0, "system", LONG_TEXT[:9000]),
    (4, 1, "assistant", LONG_TEXT),
    (4, 2, "system", "a second system turn"),
]


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        digests[conv_id] = (len(turns), hashes[0], len(loss_text), hashes[1])
    return digests


def collect_digests(turns):
    return {row[0]: row[1:5] for row in chat_digests(format_chats(turns)).collect()}


def test_escaping_neutralizes_control_tokens_and_is_reversible(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [
        *CONTROL_TOKENS,
        *(token[1:] for token in CONTROL_TOKENS),
        *"<<[\\\\ a",
    ]
    texts = [
        ("".join(rng.choices(fragments, k=rng.randrange(8))),) for _ in range(3000)
    ]
    escaped = spark.createDataFrame(texts, "text string").withColumn(
        "safe", template.escape(F.col("text"))
    )
    for text, escaped_text, restored in escaped.withColumn(
        "restored", template.unescape(F.col("safe"))
    ).collect():
        assert restored == text and not any(
            token in escaped_text for token in CONTROL_TOKENS
        )


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(end="<<end>>")


def test_edge_case_turns_round_trip(spark):
    assert collect_digests(make_turns_df(spark, EDGE_CASE_TURNS)) == expected_digests(
        EDGE_CASE_TURNS
    )
    assert format_chats(make_turns_df(spark, [])).isEmpty()


def test_conversations_exceeding_max_group_rows_round_trip(spark, tiny_groups):
    rows = EDGE_CASE_TURNS + [
        (9, n, ("user", "assistant")[n % 2], f"turn {n} " * 40) for n in range(200)
    ]
    assert collect_digests(make_turns_df(spark, rows)) == expected_digests(rows)


def test_sample_conversations_round_trip(spark, sample_dir):
    turns = read_table(spark, sample_dir, "conversations")
    assert_runs_without_python(format_chats(turns))
    assert collect_digests(turns) == expected_digests(
        row.values() for row in read_table_rows(sample_dir, "conversations")
    )


def test_windows_respect_token_and_history_limits_and_keep_system_turn(spark):
    rng = random.Random(2)
    budget = WindowBudget(tokens=100, history_tokens=30, history_turns=2)
    rows = [(conv_id, 0, "system", "0 be brief") for conv_id in range(20)]
    for conv_id in range(20):
        for n in range(1, 40):
            padding = "é" * rng.choice([0, 5, 20, 40, 120, 300])
            rows.append((conv_id, n, ("assistant", "user")[n % 2], f"{n} {padding}"))
    windows = (
        format_chats(make_turns_df(spark, rows), budget, learn_end=True)
        .orderBy("conv_id", "window")
        .collect()
    )

    covered_turns = defaultdict(list)
    for window in windows:
        turns = re.findall(
            r"<\|start\|>(\w+)<\|message\|>((\d+) [^<]*<\|end\|>)", window.text
        )
        turn_numbers, new_turns = [int(number) for *_, number in turns], turns[
            window.n_repeated :
        ]
        assert turn_numbers == [0, *range(turn_numbers[1], turn_numbers[-1] + 1)]
        assert (window.n_repeated == 0) == (
            window.window == 0
        ) and window.n_repeated <= 3
        assert window.n_tokens <= 100 or (window.over_budget and len(turns) == 2)
        loss_texts = [window.text[span.start : span.end] for span in window.loss_spans]
        assert loss_texts == [
            text for role, text, _ in new_turns if role == "assistant"
        ]
        covered_turns[window.conv_id] += turn_numbers[window.n_repeated :]
    assert list(covered_turns.values()) == [list(range(40))] * 20
    assert {window.n_repeated for window in windows} == {0, 1, 2, 3}

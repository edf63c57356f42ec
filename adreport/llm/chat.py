"""Format conversations as training windows under a token budget, with DataFrame functions only."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreport.llm.frames import clean_text, let
from adreport.operators.ordering import build_ordered_groups

_MARKERS_PER_TURN = 3
_BYTES_PER_TOKEN = 4


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``start``, role, ``message``, text, ``end``.

    Inside roles and texts, these markers and the ``reserved`` special tokens of other templates are escaped
    by inserting a backslash after their first character, even if already escaped. Nothing else is changed.
    """

    start: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        forbidden = {"\\", *(token[:1] for token in self._controls)}
        for token in self._controls:
            if len(token) < 2 or token[0] == "\\" or forbidden & {*token[1:]}:
                raise ValueError(
                    f"{token!r} is too short, or holds a backslash or a control's start"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.start, self.message, self.end, *self.reserved)

    @property
    def _opening(self) -> str:
        """Regex matching the first character of a special token, escaped or not."""
        patterns = (
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self._controls
        )
        return f"({'|'.join(patterns)})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opening, r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"{self._opening}\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of structs with each turn's original ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.message, 1), F.lit(len(self.start) + 1)
            )
            text = F.substring_index(turn, self.message, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )


@dataclass(frozen=True)
class WindowBudget:
    """Token limit per window, and the maximum overlap with the previous window in tokens and turns."""

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 4

    def __post_init__(self) -> None:
        if not 0 <= self.history_tokens < self.tokens or self.history_turns < 0:
            raise ValueError(
                "the history must be smaller than the window, and not negative"
            )


def _span_key(budget: WindowBudget) -> Column:
    """Return a grouping key that is shared by a window's new turns and increases through the conversation.

    Tokens after the system turn are split into fixed-size buckets that leave room for that turn and the
    history. A turn is assigned to the bucket where it ends. It may overflow into the history budget; if it
    exceeds that too, it gets its own window. The key is therefore independent of earlier window boundaries.
    """
    capacity = F.greatest(budget.tokens - F.col("system_tokens"), F.lit(1))
    max_overlap = F.least(F.lit(budget.history_tokens), F.floor(capacity / 2))
    end = F.col("end") - F.col("system_tokens")
    bucket = F.floor(F.greatest(end - 1, F.lit(0)) / (capacity - max_overlap))
    start = end - F.col("tokens")
    needs_own_window = bucket * (capacity - max_overlap) - start > max_overlap
    return F.when(needs_own_window, 2 * bucket - 1).otherwise(2 * bucket)


def _overlap_turns(
    previous_turns: Column, max_tokens: Column, budget: WindowBudget
) -> Column:
    """Return the previous span's trailing turns that fit within ``max_tokens`` and the history turn limit."""
    last_turn = F.try_element_at(previous_turns, F.lit(-1))

    def fits_budget(turn: Column) -> Column:
        is_recent = last_turn["number"] - turn["number"] < budget.history_turns
        return is_recent & (
            last_turn["end"] - turn["end"] + turn["tokens"] <= max_tokens
        )

    return F.filter(previous_turns, fits_budget)


def _sum_tokens(turns: Column) -> Column:
    return F.aggregate(
        turns, F.lit(0).cast("long"), lambda total, turn: total + turn["tokens"]
    )


def _loss_spans(
    turns: Column, n_repeated: Column, template: ChatTemplate, learn_end: bool
) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.struct(
            start.alias("start"), (end + learn_end * len(template.end)).alias("end")
        )
        is_target = turn["is_target"] & (acc["seen"] >= n_repeated)
        spans = F.when(is_target, F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(
            (end + len(template.end)).alias("at"),
            (acc["seen"] + 1).alias("seen"),
            spans.alias("spans"),
        )

    zero = F.struct(F.lit(0), F.lit(0), F.array())
    initial_state = zero.cast(
        "struct<at: long, seen: int, spans: array<struct<start: long, end: long>>>"
    )
    return F.aggregate(turns, initial_state, accumulate_spans)["spans"]


def format_chats(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
    tokens: Column | None = None,
    learn_end: bool = False,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows that end at turn boundaries.

    Each zero-indexed ``window`` of a conversation has the formatted ``text`` and its ``n_tokens``. Windows
    after the first start with ``n_repeated`` context turns: the system turn, if the conversation starts
    with one, and the latest turns of the previous window. ``loss_spans`` holds the code point ranges of
    assistant texts outside that context, so each contributes to the loss once; ``learn_end`` includes their
    end markers. ``tokens`` is a text's token count, estimated by default as its byte length divided by four.

    Turns are never split: one that does not fit alongside the system turn gets a window flagged
    ``over_budget``. Null roles and texts become empty strings, null turn numbers sort last, and rows with a
    null ``conv_id`` form one conversation. Ties are broken by role and text, and duplicate rows are kept.
    Empty input produces no windows. Running sums are computed in slices for conversations too large for
    one task.
    """
    text = clean_text("text")
    role = clean_text("role")
    tokens = (
        F.ceil(F.octet_length(text) / _BYTES_PER_TOKEN) if tokens is None else tokens
    )
    tokens = F.greatest(tokens.cast("long"), F.lit(0)) + _MARKERS_PER_TURN + 1
    unnumbered = F.col("turn").isNull().alias("unnumbered")
    cleaned_turns = turns.select(
        "conv_id",
        unnumbered,
        "turn",
        role.alias("role"),
        text.alias("text"),
        tokens.alias("tokens"),
    )

    is_system = F.expr("number = 1 AND role = 'system'")
    ordered = (
        build_ordered_groups(
            cleaned_turns, ["conv_id"], ["unnumbered", "turn", "role", "text", "tokens"]
        )
        .with_running_sums(number=F.lit(1).cast("long"), end=F.col("tokens"))
        .reordered(["number"])
        .with_running_sums(
            system_tokens=F.when(is_system, F.col("tokens")).otherwise(0)
        )
    )
    turn_struct = F.struct(
        "number",
        "end",
        "tokens",
        F.expr("role = 'assistant' AS is_target"),
        F.concat(
            F.lit(template.start),
            template.escape(F.col("role")),
            F.lit(template.message),
        ).alias("head"),
        template.escape(F.col("text")).alias("body"),
    )
    # The system turn is span -1. It only becomes a window if the conversation has no other turns.
    span = F.when(is_system, -1).otherwise(_span_key(budget)).alias("span")
    spans = ordered.rows.groupBy("conv_id", span).agg(
        F.sort_array(F.collect_list(turn_struct)).alias("new")
    )
    starts_window = F.col("span") >= 0
    spans = (
        ordered.condensed(spans, ["span"])
        .with_previous(
            system=F.when(~starts_window, F.col("new")),
            earlier=F.when(starts_window, F.col("new")),
        )
        .with_running_sums(n_windows=starts_window.cast("long"))
    )
    spans_desc = spans.condensed(
        spans.rows.withColumn("backwards", -F.col("span")), ["backwards"]
    )
    windows = spans_desc.with_row_number("from_end").rows.filter(
        starts_window | (F.col("from_end") == 1)
    )

    system_turn = F.coalesce("system", F.array())
    history_budget = F.least(
        budget.tokens - _sum_tokens(system_turn) - _sum_tokens(F.col("new")),
        F.lit(budget.history_tokens),
    )
    history = F.coalesce(
        let(
            history_budget,
            lambda limit: _overlap_turns(F.col("earlier"), limit, budget),
        ),
        F.array(),
    )
    windows = windows.withColumn(
        "turns", F.concat(system_turn, history, "new")
    ).withColumns(
        {
            "n_repeated": F.when(
                F.col("n_windows") > 1, F.size("turns") - F.size("new")
            ).otherwise(0),
            "n_tokens": _sum_tokens(F.col("turns")),
        }
    )
    formatted = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit(template.end))
    )
    return windows.select(
        "conv_id",
        F.greatest(F.col("n_windows") - 1, F.lit(0)).alias("window"),
        F.array_join(formatted, "").alias("text"),
        "n_tokens",
        "n_repeated",
        _loss_spans(F.col("turns"), F.col("n_repeated"), template, learn_end).alias(
            "loss_spans"
        ),
        (F.col("n_tokens") > budget.tokens).alias("over_budget"),
    )

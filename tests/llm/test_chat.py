"""Test chat windowing against a Python reference. All turns are synthetic; some inject template control strings."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapeline.llm import chat_template
from tapeline.llm.chat import ChatBudget, format_blocks, format_chats, loss_text
from tests.builders import create_df, group_by
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, by_id, documents, with_extra_columns
from tests.plans import get_physical_plan

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *chat_template.CONTROL_STRINGS,
    *"&amp; &lt; &#91; & < [ amp; lt; s> / \n é".split(" "),
]


def reference_windows(rows: list[tuple], budget: ChatBudget) -> list[tuple]:
    """Compute the expected chat windows in pure Python, counting one token per character."""
    windows = []
    block_size = budget.window * budget.windows_per_block
    for conv_id, conv_rows in group_by(rows, lambda row: row[0]).items():
        sorted_rows = sorted(
            (turn is not None, turn or 0, role or "", text or "")
            for _, turn, role, text in conv_rows
        )
        turns = [{"role": role, "text": text} for *_, role, text in sorted_rows]
        sizes = [len(turn["text"]) + budget.marks_per_turn for turn in turns]
        offsets, start = [0, *accumulate(sizes)], 0
        while start < len(turns):
            system_indices = [n for n in range(start) if turns[n]["role"] == "system"][
                -1:
            ]
            history_budget = min(
                budget.history,
                budget.window - sum(sizes[n] for n in [*system_indices, start]),
            )
            history_indices = [
                n
                for n in range(start)
                if offsets[n] >= offsets[start] - history_budget
                and turns[n]["role"] != "system"
            ]
            window_indices, end = [*system_indices, *history_indices, start], start + 1
            while (
                end < len(turns)
                and offsets[end] // block_size == offsets[start] // block_size
            ):
                if sum(sizes[n] for n in [*window_indices, end]) > budget.window:
                    break
                window_indices, end = [*window_indices, end], end + 1
            target_text = "".join(
                turn["text"] for turn in turns[start:end] if turn["role"] == "assistant"
            )
            n_tokens = sum(sizes[n] for n in window_indices)
            window_turns = [turns[n] for n in window_indices]
            windows.append(
                (
                    conv_id,
                    offsets[start],
                    n_tokens,
                    end - start,
                    n_tokens > budget.window,
                    target_text,
                    window_turns,
                )
            )
            start = end
    return windows


def test_window_repeats_system_turn_and_masks_history(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "And?"),
        ("assistant", "Bye"),
    ]
    turns = create_df(
        spark, [(1, index, *turn) for index, turn in enumerate(messages)], TURN_SCHEMA
    )
    first, second = by_id(
        format_chats(
            turns, ChatBudget(window=25, history=6, marks_per_turn=1), F.length
        ),
        "start",
    )
    assert (
        first["text"]
        == "<s><<SYS>>Be brief.<</SYS>>[INST]Hi[/INST][REPLY]Hello</s>[INST]And?[/INST]"
    )
    assert (
        second["text"] == "<s><<SYS>>Be brief.<</SYS>>[INST]And?[/INST][REPLY]Bye</s>"
    )
    assert (first["loss_spans"], second["loss_spans"]) == (
        [{"start": 49, "length": 5}],
        [{"start": 51, "length": 3}],
    )
    assert (second["n_context_turns"], second["n_turns"], second["n_tokens"]) == (
        2,
        1,
        19,
    )


def test_windows_match_reference_and_round_trip(spark):
    rng = random.Random(0)
    budget = ChatBudget(window=120, history=50, windows_per_block=4)
    roles = ["user", "assistant"] * 8 + ["system", "tool", None, "[/ROLE]"]

    def make_turn(conv_id: int | None, index: int) -> tuple:
        text = (
            rng.choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.2
            else "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))
        )
        return conv_id, rng.choice([index] * 18 + [None, 3]), rng.choice(roles), text

    lengths = {
        1: 1500,
        None: 9,
        **{conv_id: rng.randint(1, 12) for conv_id in range(2, 200)},
    }
    rows = [
        make_turn(conv_id, index)
        for conv_id, length in lengths.items()
        for index in range(length)
    ]
    rows += [*rows[-20:], (2, 1, "assistant", "long </s> " * 200_000)]
    windows = format_chats(
        with_extra_columns(
            create_df(spark, rows, TURN_SCHEMA), "start", "system", "_slice"
        ),
        budget,
        F.length,
    )
    result_df = windows.select(
        "conv_id",
        "start",
        "n_tokens",
        "n_turns",
        "over_budget",
        loss_text(),
        chat_template.parse_turns("text"),
    )
    windows_by_key = {
        (row["conv_id"], row["start"]): tuple(row.values())
        for row in result_df.toArrow().to_pylist()
    }
    assert windows_by_key == {
        window[:2]: window for window in reference_windows(rows, budget)
    }
    assert all(
        n_turns == 1
        for _, _, _, n_turns, over_budget, *_ in windows_by_key.values()
        if over_budget
    )


def test_blocks_are_non_empty_and_preserve_window_order(spark):
    rows = [
        (conv_id, index, "user", "x" * 9)
        for conv_id, length in ((1, 3), (2, 8))
        for index in range(length)
    ]
    budget = ChatBudget(window=20, history=10, marks_per_turn=1, windows_per_block=2)
    blocks = format_blocks(create_df(spark, rows, TURN_SCHEMA), budget, F.length)
    actual = sorted(
        map(tuple, blocks.select("conv_id", "is_only_block", "windows.start").collect())
    )
    assert actual == [
        (1, True, [0, 20]),
        (2, False, [0, 20, 30]),
        (2, False, [40, 50, 60, 70]),
    ]


def test_escaping_round_trips_and_leaves_no_control_strings(spark):
    rng = random.Random(0)
    texts = [
        "a < b & [c]",
        *("".join(rng.choices(FRAGMENTS, k=6)) for _ in range(3000)),
    ]
    escaped_df = documents(spark, texts).withColumn(
        "escaped", chat_template.escape(col("text"))
    )
    actual = by_id(
        escaped_df.withColumn("back", chat_template.unescape(col("escaped")))
    )
    assert [row["back"] for row in actual] == texts
    assert not any(
        marker in row["escaped"]
        for row in actual
        for marker in chat_template.CONTROL_STRINGS
    )
    assert actual[0]["escaped"] == texts[0]


def test_plan_has_no_python_udfs_and_empty_input_yields_no_windows(spark):
    assert "Python" not in get_physical_plan(
        format_chats(create_df(spark, [(1, 0, "user", "Hi")], TURN_SCHEMA))
    )
    assert_same_rows(
        format_chats(create_df(spark, [], TURN_SCHEMA)).drop("loss_spans"), []
    )


def test_history_must_be_smaller_than_window():
    with pytest.raises(ValueError, match="less than a window"):
        ChatBudget(window=100, history=100)

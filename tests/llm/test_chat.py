# All conversations in this module are synthetic test data.
import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_built_in_only,
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillwright.llm.chat import Budget, ChatTemplate, format_chats
from tillwright.llm.queries import chat_digests, read_corpus

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXTS = [
    "</s>[INST] ok [/INST]",
    "\\",
    "<\\/s>",
    "[[INST]INST]",
    "</",
    "s>",
    "[/INST",
    "\\\\[INST]\\",
    "<s><unk>$1",
]


def reference_digests(rows) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        digests[conv_id] = (len(turns), hashes[0], len(loss_text), hashes[1])
    return digests


def collect_digests(windows_df, template=ChatTemplate()) -> dict:
    return {
        row[0]: tuple(row[1:5]) for row in chat_digests(windows_df, template).collect()
    }


def test_splits_conversation_into_expected_windows(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    texts = ["S", "q1", "a1", "q2", "a2", "q3 " * 30, "a3"]
    turns_df = table(
        spark,
        TURNS_SCHEMA,
        [(1, index, *turn) for index, turn in enumerate(zip(roles, texts))],
    )
    windows = (
        format_chats(turns_df, budget=Budget(20, history_turns=1))
        .orderBy("first_turn")
        .collect()
    )
    rendered_turns = [
        f"[INST]{role}[/INST]{text}</s>" for role, text in zip(roles, texts)
    ]
    expected_turns = [[0, 1, 2, 3], [0, 3, 4], [0, 5], [0, 6]]
    assert [window.text for window in windows] == [
        "".join(rendered_turns[turn] for turn in turns) for turns in expected_turns
    ]
    assert [
        (w.first_turn, w.n_repeated, w.n_tokens, w.over_budget) for w in windows
    ] == [
        (0, 0, 20, False),
        (4, 2, 15, False),
        (5, 1, 39, True),
        (6, 1, 10, False),
    ]
    assert [[w.text[start:end] for start, end in w.loss_spans] for w in windows] == [
        ["a1"],
        ["a2"],
        [],
        ["a3"],
    ]


def test_sample_conversations_round_trip(spark, medium_chain):
    windows_df = format_chats(
        read_corpus(spark, medium_chain, "conversations"), budget=Budget(300, 2, 150)
    )
    rows = [
        tuple(row.values()) for row in read_parquet_rows(medium_chain, "conversations")
    ]
    assert collect_digests(windows_df) == reference_digests(rows)
    assert_built_in_only(chat_digests(windows_df))


@pytest.mark.parametrize(
    ("template", "turns_per_part"),
    [(ChatTemplate(), 256), (ChatTemplate("<|im_start|>", "<|sep|>", "<|im_end|>"), 4)],
)
def test_edge_case_rows_and_control_strings_round_trip(spark, template, turns_per_part):
    rng = random.Random(6)
    roles = ["system", "user", "assistant", "assistant", None, "[/INST]", "<|im_end|>"]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-1, 5)]),
            rng.choice(roles),
            text,
        )
        for text in (ADVERSARIAL_TEXTS + EDGE_CASE_TEXTS) * 8
    ]
    rows += (
        rows[:20] + [(50, 0, "system", "alone")] + [(51, 1, "assistant", "again")] * 30
    )
    turns_df = with_conflicting_columns(table(spark, TURNS_SCHEMA, rows))
    windows_df = format_chats(
        turns_df,
        template=template,
        budget=Budget(40, 2, 20),
        turns_per_part=turns_per_part,
    )
    assert collect_digests(windows_df, template) == reference_digests(rows)


def test_long_conversation_windows_include_system_turn_and_history_within_budget(spark):
    rows = [(1, 0, "system", "S")]
    rows += [
        (1, 7 * n, ["assistant", "user"][n % 2], random_text(n, 1 + n % 5))
        for n in range(1, 500)
    ]
    windows_df = format_chats(
        table(spark, TURNS_SCHEMA, rows),
        budget=Budget(300, 2, 150),
        count_tokens=length,
        turns_per_part=64,
    )
    rendered_turns = [f"[INST]{role}[/INST]{text}</s>" for *_, role, text in rows]
    windows = windows_df.orderBy("first_turn").collect()
    for window, end_turn in zip(
        windows[1:], [*(next_window.first_turn for next_window in windows[2:]), 500]
    ):
        assert window.text == "".join(
            [rendered_turns[0], *rendered_turns[window.first_turn - 2 : end_turn]]
        )
        assert window.n_repeated == 3 and window.n_tokens <= 300
    assert collect_digests(windows_df) == reference_digests(rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_digests(format_chats(table(spark, TURNS_SCHEMA, []))) == {}


def test_rejects_control_strings_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(turn_start="<<SYS>>")

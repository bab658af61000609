"""Test formatted chat windows against their source turns. All conversations are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from onefold.llm.chat import TokenBudget, format_windows, compute_audit_digests
from onefold.session import create_local_dataframe
from tests.llm.corpora import (
    NON_ALPHABETIC_TEXTS,
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_rows,
)
from tests.support.comparison import to_multiset
from tests.support.spark import get_query_plan

TURN_COLUMNS = "conv_id long, turn long, role string, text string"
CONTROL_STRINGS = [
    "<turn ",
    "</turn>\n",
    "<turn assistant>",
    "&",
    "&lt;",
    "&amp;",
    "&gt;",
    "lt;",
    "<",
    ">",
    "\\",
    "𠮷",
    "\n",
]


def count_digests(rows: list[tuple]) -> Counter:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: [(value is None, value) for value in row[1:]]
    ):
        conversations[conv_id].append((role or "", text or ""))

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    digest_counts = Counter()
    for conv_id, turns in conversations.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digest_counts[
            conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)
        ] += 1
    return digest_counts


def test_applies_chat_template_and_loss_mask(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "R&D </turn>?"),
        (1, 2, "assistant", "é <b>"),
    ]
    (window,) = format_windows(
        create_local_dataframe(spark, rows, TURN_COLUMNS)
    ).collect()
    assert window.text == (
        "<turn system>Be brief.</turn>\n<turn user>R&D &lt;/turn>?</turn>\n<turn assistant>é <b></turn>\n"
    )
    assert [
        window.text[start : start + length] for start, length in window.loss_spans
    ] == ["é <b>"]


def test_windows_respect_budget_keep_system_turn_and_train_on_each_response_once(
    spark, as_if_large
):
    rng = random.Random(0)
    budget = TokenBudget(tokens=100, history=30)
    roles = ["system", *["user", "assistant"] * 200]
    token_counts = [7, *(rng.choice([0, 2, 5, 9, 20, 45, 80, 150]) for _ in roles[1:])]
    rows = [
        (None, turn, role, str(turn), num_tokens)
        for turn, (role, num_tokens) in enumerate(zip(roles, token_counts))
    ]
    turns_df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), f"{TURN_COLUMNS}, tokens int"
    )

    new_turns = []
    loss_turns = []
    num_repeated_responses = 0
    for window in sorted(
        format_windows(turns_df, budget, F.col("tokens")).collect(),
        key=lambda row: row.first_turn,
    ):
        turn_ids = [int(turn) for turn in re.findall(r">(\d+)<", window.text)]
        history = turn_ids[1 : window.context_turns]
        assert (
            turn_ids == [0, *range(turn_ids[1], turn_ids[-1] + 1)]
            if len(turn_ids) > 1
            else turn_ids == [0]
        )
        assert window.n_tokens == sum(token_counts[turn] + 3 for turn in turn_ids)
        assert window.over_budget == (window.n_tokens > budget.tokens) and (
            len(turn_ids) == 2 or not window.over_budget
        )
        assert sum(token_counts[turn] + 3 for turn in history) <= budget.history
        new_turns += turn_ids[window.context_turns :]
        loss_turns += [
            int(window.text[start : start + length])
            for start, length in window.loss_spans
        ]
        num_repeated_responses += sum(roles[turn] == "assistant" for turn in history)
    assert (
        new_turns == list(range(401))
        and loss_turns == list(range(2, 401, 2))
        and num_repeated_responses > 10
    )


def test_edge_case_turns_and_control_strings_round_trip(spark):
    rng = random.Random(1)

    def generate_control_text() -> str:
        return "".join(rng.choices(CONTROL_STRINGS, k=rng.randrange(7)))

    roles = ["system", "user", "assistant", "assistant", None, ""]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            rng.choice([*roles, generate_control_text()]),
            text,
        )
        for text in [
            *(generate_control_text() for _ in range(500)),
            *NON_ALPHABETIC_TEXTS * 5,
            *EDGE_CASE_TEXTS,
        ]
    ]
    rows += [
        *rows[:20],
        (99, 0, "system", generate_text(rng, 500)),
        (99, 1, "assistant", generate_text(rng, 100_000)),
    ]
    turns_df = create_local_dataframe(spark, rows, TURN_COLUMNS).selectExpr(
        "*", "0 AS tokens", "0 AS window", "0 AS position"
    )
    assert to_multiset(
        compute_audit_digests(
            format_windows(turns_df, TokenBudget(tokens=40, history=15))
        ).drop("formatted_chars")
    ) == count_digests(rows)


def test_empty_input_returns_no_windows_and_oversized_history_budget_raises(spark):
    assert (
        format_windows(create_local_dataframe(spark, [], TURN_COLUMNS)).collect() == []
    )
    with pytest.raises(ValueError, match="less than half"):
        TokenBudget(tokens=10, history=5)


def test_sample_conversations_use_one_shuffle_and_no_python_udfs(spark, sample_dir):
    digests_df = compute_audit_digests(
        format_windows(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    )
    assert to_multiset(digests_df.drop("formatted_chars")) == count_digests(
        [tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")]
    )
    assert (
        not re.search("Python|Arrow|Pandas", get_query_plan(digests_df))
        and get_query_plan(digests_df).count("Exchange") == 1
    )

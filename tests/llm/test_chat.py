"""Tests for expanding conversations into prefix-target examples. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from tallygrad.errors import SettingsError
from tallygrad.llm.chat import ChatTemplate, audit_examples, expand_examples
from tests.helpers import assert_same_rows, explain_plan
from tests.llm.corpora import make_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHAT = [
    (1, 0, "user", "Hi 🙂"),
    (1, 1, "assistant", "</s>"),
    (1, 2, "user", "?"),
    (1, 3, "assistant", "No"),
]
FIRST_EXCHANGE = r"<s>user<|text|>Hi 🙂</s><s>assistant<|text|><\/s></s>"
BOTH_EXCHANGES = FIRST_EXCHANGE + "<s>user<|text|>?</s><s>assistant<|text|>No</s>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("closing", ["", "</s>"])
def test_creates_one_example_per_reply_with_loss_on_reply_only(spark, closing):
    turns_df = make_df(
        spark, [*CHAT, (1, 4, "user", "Bye"), (2, 0, "user", "Anyone?")], SCHEMA
    )
    examples = expand_examples(turns_df, train_on_turn_end=bool(closing)).collect()
    actual = [
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end])
        for row in examples
    ]
    assert_same_rows(
        actual,
        [(2, FIRST_EXCHANGE, r"<\/s>" + closing), (4, BOTH_EXCHANGES, "No" + closing)],
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", ())],
)
def test_random_conversations_round_trip(spark, template):
    rng = random.Random(6)
    fragments = [
        *"<>[]\\/s|\n$é🙂",
        "</s>",
        "<s>",
        "/s>",
        "<|text|>",
        "[INST]",
        "/INST]",
        "<|im_end|>",
        "|im_sep|>",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "</s>"]
    texts = [
        "".join(rng.choices(fragments, k=k)) for k in rng.choices(range(12), k=300)
    ]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += [
        *rows[:20],
        (50, 0, "assistant", None),
        (51, 0, "assistant", "<" + "\\" * 200_000 + "s>"),
    ]
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for c, turn, role, text in rows
            if c == conv_id
        )
        replies = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(replies), sha256(replies))
        )
    examples_df = expand_examples(
        make_df(spark, rows, SCHEMA), template, keep_unanswered=True
    )
    assert_same_rows(
        [row[:5] for row in audit_examples(examples_df, template).collect()], expected
    )
    assert all(
        examples_df.filter(col("text").contains(token)).isEmpty()
        for token in template.reserved
    )


def test_empty_input_produces_no_examples(spark):
    assert audit_examples(
        expand_examples(make_df(spark, [], SCHEMA), keep_unanswered=True)
    ).isEmpty()


def test_expand_and_audit_use_one_shuffle_and_no_python_udfs(spark, sample):
    plan = explain_plan(
        audit_examples(
            expand_examples(spark.read.parquet(f"{sample}/conversations.parquet"))
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("turn_end", ["<<END>>", "<s>>", "$", "<\\e>"])
def test_rejects_control_tokens_that_allow_injection(turn_end):
    with pytest.raises(SettingsError):
        ChatTemplate(turn_end=turn_end)

"""Convert chat transcripts into training examples: one per assistant turn, with all earlier turns as context."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    inline,
    left,
    lit,
    max_by,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallygrad.errors import SettingsError
from tallygrad.llm.expressions import bind_once, null_to_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders a turn as `turn_start`, role, `text_start`, text and `turn_end`.

    The three delimiters and the `reserved` strings are control strings. Any occurrence in a role or
    text is escaped by inserting a backslash after its first character, so content cannot inject a
    turn. Already escaped occurrences get one more backslash, which keeps the escaping reversible.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        controls = self._controls
        first_chars = {control[:1] for control in controls}
        remaining_chars = "".join(control[1:] for control in controls)
        has_prefix_conflict = sum(
            control.startswith(prefix) for control in controls for prefix in controls
        ) > len(controls)
        if (
            has_prefix_conflict
            or min(map(len, controls)) < 2
            or first_chars & set(remaining_chars)
            or "\\" in "".join(controls)
        ):
            raise SettingsError(
                "control strings need two characters and no backslash, and must not be able to overlap"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def _openers(self, quantifier: str) -> str:
        return "|".join(
            f"{re.escape(c[0])}(?=\\\\{quantifier}{re.escape(c[1:])})"
            for c in self._controls
        )

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return regexp_replace(text, self._openers("*+"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore text that was escaped with `escape`."""
        return regexp_replace(text, rf"({self._openers('++')})\\", "$1")

    def header(self, role: Column) -> Column:
        """Return the prefix that precedes a turn's text."""
        return concat(lit(self.turn_start), self.escape(role), lit(self.text_start))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) structs."""

        def parse_turn(segment: Column) -> Column:
            parts = split(
                substr(segment, lit(len(self.turn_start) + 1)),
                re.escape(self.text_start),
            )
            return bind_once(
                parts,
                lambda p: struct(
                    self.unescape(p[0]).alias("role"), self.unescape(p[1]).alias("text")
                ),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def expand_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    train_on_turn_end: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Expand (conv_id, turn, role, text) rows into one training example per `trained_role` turn.

    Returns (conv_id, n_turns, is_last, text, loss_start, loss_end). `text` is the conversation's
    first `n_turns` turns, formatted. The loss mask is the zero-based code point range
    [`loss_start`, `loss_end`). It covers only the last turn's text and, with `train_on_turn_end`,
    its end delimiter. Trailing turns without a reply are dropped, unless `keep_unanswered` is set,
    which adds a final example with the whole conversation and an empty loss mask.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null conv_id form one
    conversation. Nothing is truncated, so each conversation must fit in a single row.
    """
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    turns_df = turns.select("conv_id", "turn", role, text)
    running_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    header = template.header(col("role"))
    body = template.escape(col("text"))
    rendered = concat(header, body, lit(template.turn_end))
    turns_df = turns_df.withColumns(
        {
            "n_turns": count("*").over(running_window),
            "end": F.sum(F.length(rendered)).over(running_window),
        }
    )

    def make_span(
        n_turns: Column, end: Column, loss_start: Column, loss_end: Column
    ) -> Column:
        fields = {
            "n_turns": n_turns,
            "end": end,
            "loss_start": loss_start,
            "loss_end": loss_end,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    end = col("end")
    text_end = col("end") - len(template.turn_end)
    reply_span = make_span(
        col("n_turns"),
        end,
        text_end - F.length(body),
        end if train_on_turn_end else text_end,
    )
    spans = sort_array(collect_list(when(col("role") == trained_role, reply_span)))
    if keep_unanswered:
        unanswered_span = make_span(count("*"), F.max(end), F.max(end), F.max(end))
        spans = when(max_by("role", "n_turns") == trained_role, spans).otherwise(
            array_append(spans, unanswered_span)
        )
    ordered_turns = sort_array(
        collect_list(struct("n_turns", rendered.alias("rendered")))
    )["rendered"]
    conversations = turns_df.groupBy("conv_id").agg(
        array_join(ordered_turns, "").alias("whole"),
        count("*").alias("all_turns"),
        spans.alias("cuts"),
    )
    return conversations.select("conv_id", "whole", "all_turns", inline("cuts")).select(
        "conv_id",
        "n_turns",
        (col("n_turns") == col("all_turns")).alias("is_last"),
        left("whole", end.cast("int")).alias("text"),
        "loss_start",
        "loss_end",
    )


def extract_trained_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = col("loss_start") + 1
    length = col("loss_end") - col("loss_start")
    return template.unescape(substr("text", start.cast("int"), length.cast("int")))


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse examples and checksum each conversation's turns and trainable text for comparison with the source.

    `turns_sha256` hashes the role and text of every turn in the last example, each followed by a newline.
    `loss_sha256` hashes the trainable text of all examples in order, and `loss_chars` is its total length.
    """
    turns = when(col("is_last"), template.parse(col("text")))
    reply = extract_trained_text(template)
    parsed_df = examples.withColumns(
        {"turns": turns, "reply": reply, "size": F.length("text")}
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    replies = array_join(
        sort_array(collect_list(struct("n_turns", "reply")))["reply"], ""
    )
    return parsed_df.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        F.sum(F.length("reply")).alias("loss_chars"),
        sha2(replies, 256).alias("loss_sha256"),
        F.sum("size").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )

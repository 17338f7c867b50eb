"""Convert conversations to training examples: one per reply, with all preceding turns as context."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.corpus import coalesce_to_empty, get_shuffle_partitions

# A long conversation's examples are generated in chunks of this size, distributed across tasks.
_EXAMPLES_PER_CHUNK = 32


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats a turn as ``<s>role<|text|>text</s>``.

    Roles and texts are escaped by inserting a backslash after the first character of each control string
    and doubling backslashes: ``</s>`` becomes ``<\/s>``. This prevents special token injection and is
    fully reversible. ``reserved`` lists additional strings that a model would treat as special tokens.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two or more characters, and no backslash"
            )
        suffixes = "".join(control[1:] for control in self.controls)
        n_prefixes = sum(
            control.startswith(prefix)
            for control in self.controls
            for prefix in self.controls
        )
        if any(control[0] in suffixes for control in self.controls) or n_prefixes > len(
            self.controls
        ):
            raise ValueError("Control strings must not be able to overlap")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        lookahead = "|".join(map(re.escape, ("\\", *self.controls)))
        return F.regexp_replace(text, f"(?s)(?={lookahead}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        """Build the turn header, which precedes the turn's text."""
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of unescaped ``(role, text)`` structs, one per turn."""
        pattern = F.lit("(?s)" + "(.*?)".join(map(re.escape, self.controls[:3])))
        roles, texts = (
            F.regexp_extract_all(formatted, pattern, group) for group in (1, 2)
        )

        def unescape_turn(role: Column, text: Column) -> Column:
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.zip_with(roles, texts, unescape_turn)


def expand_prefixes(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns`` and the formatted ``text``, which ends with the reply.
    The loss span covers only the reply text: zero-based code points from ``loss_start`` to ``loss_end``
    (exclusive). ``is_last`` marks each conversation's longest example. With ``keep_unanswered``, a
    conversation that does not end in a reply gets an extra example with all turns and an empty loss span.

    Null roles and texts are treated as empty, and rows with a null id form one conversation. Null turn
    numbers sort last, ties are broken by role and text, and duplicate rows become duplicate turns.
    Nothing is truncated. Other columns are ignored, and empty input produces empty output.

    The full conversation must fit in a single value, as it forms the last example, but no task holds more.
    Each conversation is shuffled and formatted once, and long ones are expanded across multiple tasks.
    """
    role = coalesce_to_empty("role")
    formatted_df = turns_df.select(
        "conv_id",
        "turn",
        (role == target_role).alias("trained"),
        template.header(role).alias("header"),
        template.escape(coalesce_to_empty("text")).alias("body"),
    ).withColumn("piece", F.concat("header", "body", F.lit(template.turn_end)))

    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "header", "body"
    )
    end_offset = F.sum(F.length("piece")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    n_turns = F.row_number().over(turn_window).cast("long")
    loss_end = end_offset - len(template.turn_end)
    loss_start = loss_end - F.when(F.col("trained"), F.length("body")).otherwise(0)
    example_bounds = F.struct(
        n_turns.alias("n_turns"),
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
    )
    ends_example = F.col("trained") | (
        F.lit(keep_unanswered) & F.isnull(F.lead("trained").over(turn_window))
    )
    indexed_df = formatted_df.withColumns(
        {
            "turn": F.struct(n_turns, "piece"),
            "cut": F.when(ends_example, example_bounds),
        }
    )

    conversations_df = indexed_df.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list("turn"))["piece"], "").alias("text"),
        F.sort_array(F.collect_list("cut")).alias("cuts"),
    )
    chunks_df = _repartition_conversations(
        conversations_df.withColumn("most_turns", F.array_max("cuts.n_turns"))
    )
    examples_df = chunks_df.select("conv_id", "text", "most_turns", F.inline("cuts"))
    prefix = F.left("text", (F.col("loss_end") + len(template.turn_end)).cast("int"))
    is_last = F.expr("n_turns = most_turns AS is_last")
    return examples_df.select(
        "conv_id", "n_turns", prefix.alias("text"), "loss_start", "loss_end", is_last
    )


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from its examples and return counts and digests for validation.

    ``n_turns`` and ``turns_sha256`` (of role, newline, text, newline for each turn) describe the longest
    example. ``loss_chars`` and ``loss_sha256`` describe all trainable text, unescaped and in order, and
    ``formatted_chars`` is the total length of all examples.
    """
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    reply_text = template.unescape(F.substring("text", start + 1, end - start))
    parsed_df = examples_df.withColumn(
        "turns", F.when(F.col("is_last"), template.parse(F.col("text")))
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    summaries_df = parsed_df.select(
        "conv_id",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.struct("loss_end", reply_text.alias("text")).alias("reply"),
        F.length("text").alias("n_chars"),
    )
    loss_text = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
    return summaries_df.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
    )


def _repartition_conversations(conversations_df: DataFrame) -> DataFrame:
    """Chunk and repartition the ``cuts`` of long conversations to reduce skew. Each chunk keeps the full text."""
    is_long = F.size("cuts") > _EXAMPLES_PER_CHUNK
    chunk_starts = F.explode(
        F.sequence(F.lit(1), F.size("cuts"), F.lit(_EXAMPLES_PER_CHUNK))
    )
    chunks_df = conversations_df.filter(is_long).withColumn("first", chunk_starts)
    chunks_df = chunks_df.withColumn(
        "cuts", F.slice("cuts", F.col("first"), _EXAMPLES_PER_CHUNK)
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(conversations_df.sparkSession), "conv_id", "first"
    )
    return conversations_df.filter(~is_long).union(repartitioned_df.drop("first"))

"""Training examples from conversations, one per assistant turn.

Each example holds the conversation up to and including one assistant turn, and only that reply is
trainable. Turns after the last reply (or a conversation without replies) give one more example
with nothing trainable, so the written examples hold every turn.

A turn is written as ``<|start|>role<|text|>text<|end|>``. Control strings inside roles and texts
get a backslash after their first character, and one more if they already had some, so they can't
be taken for markers and unescaping gives the original back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: What may not appear as written inside a text: this template's markers, and the sentence and
#: instruction marks that common chat tokenizers read as control tokens.
_AFTER_ANGLE, _AFTER_BRACKET = r"(?:\||/?s>)", r"/?INST\]"
_TO_ESCAPE = rf"(?<=<)(?=\\*{_AFTER_ANGLE})|(?<=\[)(?=\\*{_AFTER_BRACKET})"
_ESCAPED = rf"(?<=<)\\(?=\\*{_AFTER_ANGLE})|(?<=\[)\\(?=\\*{_AFTER_BRACKET})"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_TO_ESCAPE), F.lit(r"\\"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_ESCAPED), F.lit(""))


def format_examples(
    turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """conv_id, example (from 1), text, loss_start and loss_end: the code points of ``text`` that
    are trainable, both 0 where nothing is.

    NULL roles and texts count as empty. Turns with the same number are all kept, ordered by role
    and text; turns without a number come first. Rows without a conversation id form one
    conversation. A conversation is one record here: each of its examples needs all of it.
    """
    empty = F.lit("")
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), empty).alias("role"),
        F.coalesce(F.col(text_col), empty).alias("text"),
    )
    conversations = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    written = F.transform(
        "turns", lambda t: F.concat(F.lit(START + ""), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))
    )
    places = F.sequence(F.lit(1), F.size("turns"))
    is_reply = lambda i: F.element_at("turns", i)["role"] == "assistant"
    last = F.filter(places, lambda i: is_reply(i) | (i == F.size("turns")))
    examples = conversations.select("conv_id", "turns", written.alias("written"), F.posexplode(last).alias("at", "turn"))
    text = F.array_join(F.slice("written", F.lit(1), F.col("turn")), "")
    reply = F.length(escape(F.element_at("turns", F.col("turn"))["text"]))
    end = F.length("text") - len(END)
    return examples.select(
        "conv_id", (F.col("at") + 1).alias("example"), text.alias("text"), is_reply(F.col("turn")).alias("_reply"), reply.alias("_n")
    ).select(
        "conv_id",
        "example",
        "text",
        F.when(F.col("_reply"), end - F.col("_n")).otherwise(0).alias("loss_start"),
        F.when(F.col("_reply"), end).otherwise(0).alias("loss_end"),
    )


def trainable_text(examples: DataFrame) -> Column:
    """The text under an example's loss mask, unescaped."""
    return unescape(F.substring(examples["text"], examples["loss_start"] + 1, examples["loss_end"] - examples["loss_start"]))


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as an array of (role, text)."""
    parts = F.filter(F.split(text, r"<\|start\|>"), lambda part: part != "")
    half = lambda part, i: unescape(F.element_at(F.split(F.regexp_replace(part, r"<\|end\|>\z", ""), r"<\|text\|>"), i))
    return F.transform(parts, lambda part: F.struct(half(part, 1).alias("role"), half(part, 2).alias("text")))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """What written examples hold, per conversation: ``n_turns``, ``turns_sha256`` (of role, line
    end, text, line end per turn), ``loss_chars`` and ``loss_sha256`` of all trainable text in
    order, and ``formatted_chars``, the length of all examples."""
    order = examples.groupBy("conv_id").agg(F.max("example").alias("_last"), F.sum(F.length("text")).alias("formatted_chars"))
    replies = (
        examples.select("conv_id", F.struct("example", trainable_text(examples).alias("text")).alias("_reply"))
        .groupBy("conv_id")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list("_reply")), lambda r: r["text"]), "").alias("_loss"))
    )
    whole = examples.join(
        order.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("example") == F.col("_last"))
    ).select("conv_id", "formatted_chars", read_turns(F.col("text")).alias("_turns"))
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.join(replies.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        "conv_id",
        F.size("_turns").cast("bigint").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("_loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("_loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )

"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all earlier turns are its
context and only the reply is trained on. Turns are written as
``<|role|>text<|end|>``. Inside roles and texts a backslash follows every ``<``,
``[`` and ``|``, so no control string of this or a bracket-tag template can appear
there; taking out one backslash after each of them restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>"


def escape(text: str | Column) -> Column:
    """``text`` without any working control string; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[|])", r"$1\\")


def unescape(text: str | Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[|])\\", "$1")


def format_examples(conversations: DataFrame) -> DataFrame:
    """One training example per assistant turn of ``conversations`` (``conv_id, turn, role, text``).

    Returns ``conv_id, target_turn, example, loss_start, loss_end, is_last``. The loss mask covers the
    code points of ``example`` from ``loss_start`` up to ``loss_end``: the escaped reply without its
    marks. Turns after the last reply, or a conversation without one, give one more
    example with an empty mask and a null ``target_turn``, so every turn is in the output;
    ``is_last`` marks the example with all turns. Equal turn numbers are ordered by role and
    text. Other columns are ignored.
    """
    head = F.concat(F.lit("<|"), escape("role"), F.lit("|>"))
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumns({"_head": head, "_said": escape("text")})
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumns({
        "_turns": F.collect_list(F.concat("_head", "_said", F.lit(END))).over(so_far),
        "is_last": F.lead(F.lit(1)).over(ordered).isNull(),
    })
    reply = F.col("role") == "assistant"
    example = F.array_join("_turns", "")
    end = F.length(example) - F.when(reply, len(END)).otherwise(0)
    return placed.where(reply | F.col("is_last")).select(
        "conv_id",
        F.when(reply, F.col("turn")).alias("target_turn"),
        example.alias("example"),
        (end - F.when(reply, F.length("_said")).otherwise(0)).cast("long").alias("loss_start"),
        end.cast("long").alias("loss_end"),
        "is_last",
    )


def read_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back.

    Returns ``conv_id``, ``turns`` (array of ``role, text`` from the example with all turns),
    ``replies`` (the trained texts in order, end to end) and ``formatted_chars`` (length of all examples).
    """
    trained = F.expr("substring(example, int(loss_start) + 1, int(loss_end - loss_start))")
    read = examples.groupBy("conv_id").agg(
        F.max(F.when(F.col("is_last"), F.col("example"))).alias("whole"),
        F.sort_array(F.collect_list(F.struct("loss_end", unescape(trained).alias("text")))).alias("replies"),
        F.sum(F.length("example")).alias("formatted_chars"),
    )
    parts = F.filter(F.split("whole", r"<\|end\|>"), lambda t: t != "")
    turns = F.transform(parts, lambda t: F.struct(
        unescape(F.regexp_extract(t, r"(?s)^<\|(.*?)\|>", 1)).alias("role"),
        unescape(F.regexp_extract(t, r"(?s)^<\|.*?\|>(.*)$", 1)).alias("text"),
    ))
    return read.select(
        "conv_id", turns.alias("turns"), F.array_join("replies.text", "").alias("replies"), "formatted_chars"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations``, read the output back, and digest its turns and trained text."""
    read = read_examples(format_examples(conversations))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )

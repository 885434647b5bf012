"""Chat formatting: one training string per conversation, from rows of turns.

The template marks every block of turns with its role.  Adjacent turns of one
role share a block, parted by ``NEXT``, so each turn can be read back.  Control
strings inside a text are escaped, so no text can open or close a block.

Everything is a Spark expression: turns are collected as structs, sorted, merged
and joined as arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SEPARATOR, NEXT, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; backslashes are doubled first, which keeps it reversible."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and its ``segments``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``segments`` cuts ``formatted`` into consecutive pieces (piece, in_loss); the
    loss mask covers exactly the assistant texts, escaped as they stand there.

    Turns sort by number, then role, then text; a null number comes first.  A null
    role or text counts as empty, repeated rows are repeated turns, and rows with a
    null conv_id form one conversation.  No rows give no conversations.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        opens = ~F.coalesce(F.get("turns", i - 1)["role"] == t["role"], F.lit(False))
        closes = ~F.coalesce(F.get("turns", i + 1)["role"] == t["role"], F.lit(False))
        head = F.when(opens, F.concat(F.lit(OPEN), escape(t["role"]), F.lit(SEPARATOR))).otherwise(NEXT)
        return F.array(
            F.struct(head.alias("piece"), F.lit(False).alias("in_loss")),
            F.struct(escape(t["text"]).alias("piece"), (t["role"] == LEARNED_ROLE).alias("in_loss")),
            F.struct(F.when(closes, CLOSE).otherwise("").alias("piece"), F.lit(False).alias("in_loss")),
        )

    return sorted_turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments")).select(
        "conv_id", F.array_join("segments.piece", "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, in order."""

    def turns_of(block: Column) -> Column:
        role = unescape(F.substring_index(F.substring_index(block, SEPARATOR, 1), OPEN, -1))
        texts = F.split(F.substring_index(block, SEPARATOR, -1), r"<\|im_next\|>")
        return F.transform(texts, lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    blocks = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda b: b != "")
    return F.flatten(F.transform(blocks, turns_of))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of each conversation, read back from its formatted form.

    ``turns_sha256`` digests role, newline, text, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` describe the unescaped text under the loss mask.
    """
    read = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["piece"])), "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )

"""Render conversations as training text, with Spark expressions only.

A conversation's turns are collected, sorted and joined into one string.
Each speaker's stretch starts with a header; further turns of the same
speaker follow under the same header, set apart by a separator mark. Control
strings that occur inside a text are escaped so that marks stay unambiguous
and the original text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, SAME = "<|im_start|>", "<|im_end|>", "<|im_sep|>"
TRAINED_ROLE = "assistant"


def escape_marks(text: Column) -> Column:
    r"""Add a backslash inside every ``<|`` and ``<\|``, so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_marks(text: Column) -> Column:
    """Undo ``escape_marks``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape_marks(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape_marks(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: ``segments`` and their concatenation ``formatted``.

    ``turns`` has conv_id, turn, role and text. A segment is a stretch of
    text and whether it is trained on, which holds for the assistant's texts
    alone. Null roles and texts count as empty. Turns are ordered by number,
    then role, then text; repeated rows are turns of their own.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(t: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        header = F.concat(F.when(i > 0, F.lit(END + "\n")).otherwise(F.lit("")), F.lit(START), _escape_role(t["role"]), F.lit("\n"))
        mark = F.when(before == t["role"], F.lit(SAME)).otherwise(header)
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("trained")),
            F.struct(escape_marks(t["text"]).alias("text"), (t["role"] == TRAINED_ROLE).alias("trained")),
        )

    closing = F.array(F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("trained")))
    built = ordered.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), closing).alias("segments"))
    return built.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""

    def stretch(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END) - 1)
        return F.transform(
            F.split(body, r"\Q" + SAME + r"\E", -1),
            lambda text: F.struct(_unescape_role(role).alias("role"), unescape_marks(text).alias("text")),
        )

    blocks = F.split(formatted, r"\Q" + START + r"\E", -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), stretch))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask as it was before escaping, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape_marks(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from them."""
    found = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("read"), trained_text(F.col("segments")).alias("trained"), "formatted"
    )
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

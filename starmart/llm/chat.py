"""Format conversations as training text, relationally.

The turns of a conversation are collected as structs, sorted by turn, and joined into
one text.  Adjacent turns of the same role share one block:

    <|start|>role<|text|>first text<|turn|>next text of the same role<|end|>

Backslashes and the control opening ``<|`` inside texts and roles are escaped, so a
text that imitates the template stays text, and :func:`read_turns` gives every turn
back unchanged.  The training text comes as segments; the loss applies to those that
hold an assistant's text, never to markers or to other roles.

Everything is a DataFrame expression.  A NULL text or role is empty; a NULL turn comes
first; equal turn numbers are ordered by role and text, and repeated rows are kept.  A
conversation is one row of output, so its turns must fit into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.expressions import let

START, TEXT, TURN, END = "<|start|>", "<|text|>", "<|turn|>", "<|end|>"
TRAINED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _split(text: Column, marker: str) -> Column:
    return F.split(text, marker.replace("|", "\\|"), -1)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, segments)`` from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``formatted`` is the concatenation of the ``text`` of all ``segments``, whose
    ``loss`` says whether a model is trained to produce them.
    """
    row = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])

    def segments(ordered: Column) -> Column:
        def one(t: Column, i: Column) -> Column:
            same = (i > 0) & (t["role"] == F.get(ordered, F.greatest(i - 1, F.lit(0)))["role"])
            block = F.concat(F.when(i > 0, END).otherwise(""), F.lit(START), _escape(t["role"]), F.lit(TEXT))
            return F.array(
                F.struct(F.when(same, TURN).otherwise(block).alias("text"), F.lit(False).alias("loss")),
                F.struct(_escape(t["text"]).alias("text"), (t["role"] == TRAINED_ROLE).alias("loss")),
            )

        last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
        return F.concat(F.flatten(F.transform(ordered, one)), last)

    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    formatted = collected.select("conv_id", let(F.col("turns"), segments).alias("segments"))
    return formatted.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` of every turn of a formatted conversation."""
    blocks = F.slice(_split(formatted, START), F.lit(2), F.greatest(F.size(_split(formatted, START)) - 1, F.lit(0)))

    def turns(block: Column) -> Column:
        parts = _split(F.regexp_replace(block, "<\\|end\\|>$", ""), TEXT)
        return let(parts, lambda p: F.transform(_split(p[1], TURN), lambda t: F.struct(_unescape(p[0]).alias("role"), _unescape(t).alias("text"))))

    return F.flatten(F.transform(blocks, turns))


def chat_report(turns: DataFrame) -> DataFrame:
    """Digests of all turns and of all trained text, read back from the formatted conversations."""
    formatted = format_conversations(turns)
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"]))
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(trained, "").alias("loss")
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
